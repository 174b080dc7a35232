"""Captured responses: token usage, assembled output, billable images, and what they cost.

``captured_events`` cuts stored bodies into an event table ``(request_id, vendor, seq, data)``: one JSON
payload per row (a whole body or one SSE ``data:`` line), ``seq`` ordering
the events of a request. Everything is parsed JVM-side with variants and
aggregated per request, so a long stream is one group of small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterbook.functions.measures import MONEY, money_sum
from meterbook.operators.rating import rate_tokens, with_base_prices

def captured_events(captures: DataFrame) -> DataFrame:
    """The JSON payloads of each captured body in order: its ``data:`` lines, or the body itself where it has none.

    Comments and the closing marker of a stream are left out. Lines end with LF or CRLF.
    """
    lines = F.filter(F.split("body", r"\r?\n"), lambda line: line.startswith("data:"))
    data = F.transform(lines, lambda line: F.btrim(F.substr(line, F.lit(6))))
    payloads = F.when(F.size(data) > 0, F.filter(data, lambda d: d != "[DONE]")).otherwise(F.array("body"))
    return captures.where(F.col("body").isNotNull()).select(F.col("id").alias("request_id"), F.lower("vendor").alias("vendor"), F.posexplode(payloads).alias("seq", "data"))


INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _int(v: Column, path: str) -> Column:
    """A JSON integer at ``path`` (null when missing or not an integer)."""
    t = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(t.isin(*INT_TYPES), F.try_variant_get(v, path, "bigint"))


def _last_positive(value: Column) -> Column:
    return F.max_by(F.when(value > 0, value), F.when(value > 0, F.col("seq")))


def extract_usage(events: DataFrame) -> DataFrame:
    """Token counts per request from Anthropic, OpenAI and Gemini payloads.

    Anthropic: the last positive value of each field over the stream.
    OpenAI: turns summed; a turn whose usage is malformed counts nothing.
    Gemini: the last usage block; input = prompt - cached, output = candidates + thoughts.
    """
    v = F.col("_v")
    e = events.withColumn("_v", F.try_parse_json("data"))
    a_usage = F.coalesce(F.try_variant_get(v, "$.usage", "variant"), F.try_variant_get(v, "$.message.usage", "variant"))
    # A body that isn't a stream is the response itself.
    o_usage = F.coalesce(F.try_variant_get(v, "$.response.usage", "variant"), F.when(F.try_variant_get(v, "$.type", "string").isNull(), F.try_variant_get(v, "$.usage", "variant")))
    o_ok = F.coalesce(F.schema_of_variant(o_usage).startswith("OBJECT"), F.lit(False))
    o_in, o_out = _int(o_usage, "$.input_tokens"), _int(o_usage, "$.output_tokens")
    o_cached_t = F.schema_of_variant(F.try_variant_get(o_usage, "$.input_tokens_details.cached_tokens", "variant"))
    o_cached = F.when(o_cached_t.isNull(), F.lit(0)).otherwise(_int(o_usage, "$.input_tokens_details.cached_tokens"))
    o_valid = o_ok & o_in.isNotNull() & o_out.isNotNull() & o_cached.isNotNull()
    g = F.try_variant_get(v, "$.usageMetadata", "variant")
    g_details = F.try_variant_get(g, "$.candidatesTokensDetails", "array<variant>")
    g_image = F.try_element_at(
        F.transform(F.filter(g_details, lambda d: F.try_variant_get(d, "$.modality", "string") == "IMAGE"), lambda d: _int(d, "$.tokenCount")), F.lit(1)
    )
    parts = e.select(
        "request_id",
        "vendor",
        "seq",
        F.when(F.col("vendor") == "anthropic", _int(a_usage, "$.input_tokens")).alias("a_in"),
        F.when(F.col("vendor") == "anthropic", _int(a_usage, "$.output_tokens")).alias("a_out"),
        F.when(F.col("vendor") == "anthropic", _int(a_usage, "$.cache_read_input_tokens")).alias("a_cr"),
        F.when(F.col("vendor") == "anthropic", _int(a_usage, "$.cache_creation_input_tokens")).alias("a_cc"),
        F.when((F.col("vendor") == "openai") & o_valid, o_in).alias("o_in"),
        F.when((F.col("vendor") == "openai") & o_valid, o_out).alias("o_out"),
        F.when((F.col("vendor") == "openai") & o_valid, o_cached).alias("o_cr"),
        ((F.col("vendor") == "openai") & o_usage.isNotNull() & ~o_valid).cast("int").alias("o_bad"),
        F.when((F.col("vendor") == "gemini") & g.isNotNull(), F.struct(
            (F.coalesce(_int(g, "$.promptTokenCount"), F.lit(0)) - F.coalesce(_int(g, "$.cachedContentTokenCount"), F.lit(0))).alias("i"),
            (F.coalesce(_int(g, "$.candidatesTokenCount"), F.lit(0)) + F.coalesce(_int(g, "$.thoughtsTokenCount"), F.lit(0))).alias("o"),
            F.coalesce(_int(g, "$.cachedContentTokenCount"), F.lit(0)).alias("c"),
            F.coalesce(g_image, F.lit(0)).alias("img"),
        )).alias("g"),
    )
    agg = parts.groupBy("request_id", "vendor").agg(
        _last_positive(F.col("a_in")).alias("a_in"),
        _last_positive(F.col("a_out")).alias("a_out"),
        _last_positive(F.col("a_cr")).alias("a_cr"),
        _last_positive(F.col("a_cc")).alias("a_cc"),
        F.sum("o_in").alias("o_in"),
        F.sum("o_out").alias("o_out"),
        F.sum("o_cr").alias("o_cr"),
        F.sum("o_bad").alias("malformed"),
        F.max_by("g", F.when(F.col("g").isNotNull(), F.col("seq"))).alias("g"),
        F.max(F.coalesce("a_in", "a_out", "a_cr", "a_cc", "o_in", "g.i").isNotNull()).alias("metered"),
    )
    vendor = F.col("vendor")
    def pick(a, o, gg):
        return F.coalesce(F.when(vendor == "anthropic", a).when(vendor == "openai", o).when(vendor == "gemini", gg), F.lit(0)).cast("long")

    return agg.select(
        "request_id",
        "vendor",
        pick(F.col("a_in"), F.col("o_in"), F.col("g.i")).alias("input_tokens"),
        pick(F.col("a_out"), F.col("o_out"), F.col("g.o")).alias("output_tokens"),
        pick(F.col("a_cr"), F.col("o_cr"), F.col("g.c")).alias("cache_read_tokens"),
        pick(F.col("a_cc"), F.lit(0), F.lit(0)).alias("cache_creation_tokens"),
        pick(F.lit(0), F.lit(0), F.col("g.img")).alias("image_output_tokens"),
        F.coalesce("malformed", F.lit(0)).cast("long").alias("malformed_events"),
        "metered",
    )


def meter_responses(captures: DataFrame, prices: DataFrame, keys: DataFrame, groups: DataFrame) -> DataFrame:
    """Each captured response with its customer, what it costs, and ``outcome``: 'billed', or why it can't be.

    A response without readable token counts, without a known key or without a price can't be billed.
    The charge takes the multiplier of the key's group; a negative one counts as 0.
    """
    counts = extract_usage(captured_events(captures)).withColumnRenamed("request_id", "id").drop("vendor")
    multipliers = groups.select(F.col("id").alias("group_id"), "rate_multiplier")
    owners = keys.select(F.col("id").alias("api_key_id"), "user_id", "group_id").join(multipliers, "group_id", "left").drop("group_id").withColumn("known", F.lit(True))
    rows = captures.select("id", "api_key_id", "vendor", "model", "captured_at").join(counts, "id", "left").join(owners, "api_key_id", "left")
    # This vendor counts cached tokens among the input.
    uncached = F.when(F.lower("vendor") == "openai", F.greatest(F.col("input_tokens") - F.col("cache_read_tokens"), F.lit(0))).otherwise(F.col("input_tokens"))
    usage = rows.withColumns({
        "input_tokens": uncached, "cache_creation_5m_tokens": F.lit(0), "cache_creation_1h_tokens": F.lit(0),
        "service_tier": F.lit(None).cast("string"), "rate_multiplier": F.coalesce("rate_multiplier", F.lit(1).cast("decimal(10,4)")),
    })
    rated = rate_tokens(with_base_prices(usage, prices))
    outcome = F.when(~F.coalesce("metered", F.lit(False)), "no_usage").when(F.col("known").isNull(), "no_key").when(F.col("base").isNull(), "no_price").otherwise("billed")
    billed = F.col("outcome") == "billed"
    return rated.withColumn("outcome", outcome).select(
        "id", "user_id", "api_key_id", F.to_date("captured_at").alias("day"), "outcome",
        F.when(billed, F.col("total_cost")).otherwise(0).cast(MONEY).alias("total_cost"), F.when(billed, F.col("actual_cost")).otherwise(0).cast(MONEY).alias("charge"),
    )


def daily_charges(metered: DataFrame) -> DataFrame:
    """Responses and money per customer, day and outcome."""
    return metered.groupBy("user_id", "day", "outcome").agg(F.count(F.lit(1)).alias("responses"), money_sum("total_cost").alias("total_cost"), money_sum("charge").alias("charge"))


# Delta event types and the output part they extend.
DELTA_KINDS = {
    "response.output_text.delta": "text",
    "response.reasoning_text.delta": "reasoning",
    "response.reasoning_summary_text.delta": "reasoning",
    "response.function_call_arguments.delta": "tool_arguments",
}


# The same for the parts of a content block.
BLOCK_KINDS = {"text_delta": "text", "thinking_delta": "reasoning", "input_json_delta": "tool_arguments"}


def assemble_responses(events: DataFrame) -> DataFrame:
    """Full text, reasoning and tool-call arguments per response from its ordered deltas."""
    v = F.try_parse_json("data")
    named = lambda names, c: F.try_element_at(F.create_map(*[F.lit(x) for kv in names.items() for x in kv]), c)
    text = lambda path: F.try_variant_get(F.col("_v"), path, "string")
    block = F.col("_type") == "content_block_delta"
    parts_text = F.array_join(F.transform(F.try_variant_get("_v", "$.candidates[0].content.parts", "array<variant>"), lambda p: F.try_variant_get(p, "$.text", "string")), "")
    kind = F.when(block, named(BLOCK_KINDS, text("$.delta.type"))).when(F.col("_type").isNull() & parts_text.isNotNull(), "text").otherwise(named(DELTA_KINDS, F.col("_type")))
    delta = F.when(block, F.coalesce(text("$.delta.text"), text("$.delta.thinking"), text("$.delta.partial_json"))).when(F.col("_type").isNull(), parts_text).otherwise(text("$.delta"))
    index = F.coalesce(F.try_variant_get("_v", "$.output_index", "int"), F.try_variant_get("_v", "$.index", "int"), F.lit(0))
    d = events.select("request_id", "seq", v.alias("_v")).withColumn("_type", text("$.type")).select(
        "request_id", "seq", kind.alias("kind"), index.alias("output_index"), delta.alias("delta")
    ).where(F.col("kind").isNotNull() & F.col("delta").isNotNull())
    parts = d.groupBy("request_id", "kind", "output_index").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("seq", "delta"))), lambda x: x["delta"]), "").alias("part")
    )
    return parts.groupBy("request_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == "text", F.struct("output_index", "part")))), lambda x: x["part"]), "").alias("text"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == "reasoning", F.struct("output_index", "part")))), lambda x: x["part"]), "").alias("reasoning"),
        F.transform(F.array_sort(F.collect_list(F.when(F.col("kind") == "tool_arguments", F.struct("output_index", "part")))), lambda x: x["part"]).alias("tool_arguments"),
    )


IMAGE_ITEM_TYPES = ("", "image_generation_call", "image_generation.completed")


def _image_items(v: Column) -> Column:
    """Candidate image items of one payload: done items, completed outputs, completion events."""
    etype = F.coalesce(F.btrim(F.try_variant_get(v, "$.type", "string")), F.lit(""))
    def single(p):
        return F.array(F.try_variant_get(v, p, "variant"))

    outputs = F.coalesce(F.try_variant_get(v, "$.response.output", "array<variant>"), F.array().cast("array<variant>"))
    body_outputs = F.concat(
        F.coalesce(F.try_variant_get(v, "$.output", "array<variant>"), F.array().cast("array<variant>")),
        outputs,
    )
    completed = F.coalesce(F.try_variant_get(v, "$.item", "variant"), F.try_variant_get(v, "$.output", "variant"), v)
    return (
        F.when(etype == "response.output_item.done", single("$.item"))
        .when(etype.isin("response.completed", "response.done"), outputs)
        .when(etype == "image_generation.completed", F.array(completed))
        .when(etype == "", body_outputs)
        .otherwise(F.array().cast("array<variant>"))
    )


def count_images(events: DataFrame) -> DataFrame:
    """Billable images per response: distinct finished items by id, call id or content hash,
    or the longest ``data`` array when that is larger; partial images never count."""
    v = F.try_parse_json("data")
    e = events.select("request_id", v.alias("_v"))
    data_len = F.size(F.try_variant_get(F.col("_v"), "$.data", "array<variant>"))
    items = e.select("request_id", F.explode(_image_items(F.col("_v"))).alias("it")).where(F.col("it").isNotNull())
    it = F.col("it")
    itype = F.coalesce(F.btrim(F.try_variant_get(it, "$.type", "string")), F.lit(""))
    result = F.coalesce(
        F.nullif(F.btrim(F.try_variant_get(it, "$.result", "string")), F.lit("")),
        F.nullif(F.btrim(F.try_variant_get(it, "$.b64_json", "string")), F.lit("")),
        F.nullif(F.btrim(F.try_variant_get(it, "$.url", "string")), F.lit("")),
    )
    key = F.coalesce(
        F.nullif(F.btrim(F.try_variant_get(it, "$.id", "string")), F.lit("")),
        F.nullif(F.btrim(F.try_variant_get(it, "$.call_id", "string")), F.lit("")),
        F.sha2(result, 256),
    )
    is_obj = F.coalesce(F.schema_of_variant(it).startswith("OBJECT"), F.lit(False))
    partial = F.lower(F.to_json(it)).contains("partial_image")
    ok = is_obj & itype.isin(*IMAGE_ITEM_TYPES) & ~partial & (result.isNotNull() | (itype == "image_generation.completed"))
    counted = items.where(ok & key.isNotNull()).groupBy("request_id").agg(F.count_distinct(key).alias("items"))
    arrays = e.groupBy("request_id").agg(F.coalesce(F.max(F.when(data_len >= 0, data_len)), F.lit(0)).alias("data_max"))
    return arrays.join(counted, "request_id", "left").select(
        "request_id",
        F.coalesce("items", F.lit(0)).cast("long").alias("distinct_items"),
        F.col("data_max").cast("long").alias("max_data_array"),
        F.greatest(F.coalesce("items", F.lit(0)), F.col("data_max")).cast("long").alias("images"),
    )
