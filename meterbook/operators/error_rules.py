"""Pass-through rules: which supplier errors reach the client, and under which status.

One Aho-Corasick automaton holds the keywords of all rules, so each error body is read once however
many rules there are. Only rules whose code or keyword was seen are then looked at.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TAGS = "id long, rule_id long, returned_status int, skip_monitoring boolean"


class Rulebook:
    """The enabled rules, found by status code and by keyword."""

    def __init__(self, rules: list[dict]):
        self.rules = [r for r in rules if r["enabled"]]
        self.by_code: dict[int, set[int]] = defaultdict(set)
        self.by_word: dict[str, set[int]] = defaultdict(set)
        self.platforms = [{p.lower() for p in r["platforms"] or [] if p is not None} for r in self.rules]
        for i, rule in enumerate(self.rules):
            for code in rule["error_codes"] or []:
                self.by_code[code].add(i)
            for word in rule["keywords"] or []:
                if word is not None:
                    self.by_word[word.lower()].add(i)
        # Every text holds the empty keyword.
        self.always = self.by_word.pop("", set())
        self.words = ahocorasick.Automaton()
        for word in self.by_word:
            self.words.add_word(word, word)
        self.words.make_automaton()
        self.known: dict[tuple, dict | None] = {}

    def governing(self, status: int | None, platform: str | None, body: str | None) -> dict | None:
        """The matching rule with the lowest priority, then the lowest id."""
        found = frozenset(word for _, word in self.words.iter((body or "").lower())) if self.by_word else frozenset()
        key = (status, platform, found)
        if key not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = self._choose(status, platform, found)
        return self.known[key]

    def _choose(self, status: int | None, platform: str | None, found: frozenset[str]) -> dict | None:
        coded = self.by_code.get(status, set()) if status is not None else set()
        worded = self.always.union(*(self.by_word[w] for w in found))
        best = None
        for i in coded | worded:
            rule = self.rules[i]
            if rule["platforms"] and (platform or "").lower() not in self.platforms[i]:
                continue
            if rule["match_mode"] == "all" and ((rule["error_codes"] and i not in coded) or (rule["keywords"] and i not in worded)):
                continue
            if best is None or (rule["priority"], rule["rule_id"]) < (best["priority"], best["rule_id"]):
                best = rule
        return best


def tag_errors(errors: DataFrame, rules: DataFrame) -> DataFrame:
    """Per error: the rule that governs it, the status the client gets, and whether monitoring skips it.

    A rule matches an enabled rule's platforms, if it names any, and its conditions: status codes and
    keywords in the body, ignoring case. Mode 'all' needs each kind of condition that the rule has, any other
    mode one of them. A rule without conditions never matches. Rules are written by hand, so the
    table is small enough to send to every task.
    """
    book = [r.asDict() for r in rules.drop("name", "custom_message").collect()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Rulebook(book)
        for batch in batches:
            statuses = batch.column("status").to_pylist()
            chosen = [own.governing(*row) for row in zip(statuses, batch.column("platform").to_pylist(), batch.column("error_body").to_pylist())]
            returned = [status if rule is None or rule["response_code"] is None else rule["response_code"] for status, rule in zip(statuses, chosen)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array([rule and rule["rule_id"] for rule in chosen], pa.int64()),
                    pa.array(returned, pa.int32()),
                    pa.array([rule is not None and rule["skip_monitoring"] for rule in chosen], pa.bool_()),
                ],
                names=["id", "rule_id", "returned_status", "skip_monitoring"],
            )

    status = F.coalesce("upstream_status_code", "status_code").alias("status")
    return errors.select("id", status, "platform", "error_body").mapInArrow(run, TAGS)
