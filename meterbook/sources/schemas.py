"""Declared schemas of the stored tables (DDL strings, read with ``spark.read.schema``)."""

USAGE_LOGS = (
    "id BIGINT, user_id BIGINT, api_key_id BIGINT, account_id BIGINT, group_id BIGINT, subscription_id BIGINT, "
    "channel_id BIGINT, request_id STRING, model STRING, requested_model STRING, upstream_model STRING, "
    "model_mapping_chain STRING, service_tier STRING, reasoning_effort STRING, billing_mode STRING, "
    "billing_tier STRING, image_size STRING, inbound_endpoint STRING, upstream_endpoint STRING, user_agent STRING, "
    "ip_address STRING, input_tokens INT, output_tokens INT, cache_creation_tokens INT, cache_read_tokens INT, "
    "cache_creation_5m_tokens INT, cache_creation_1h_tokens INT, image_output_tokens INT, image_count INT, "
    "duration_ms INT, first_token_ms INT, input_cost DECIMAL(20,10), output_cost DECIMAL(20,10), "
    "image_output_cost DECIMAL(20,10), cache_creation_cost DECIMAL(20,10), cache_read_cost DECIMAL(20,10), "
    "total_cost DECIMAL(20,10), actual_cost DECIMAL(20,10), account_stats_cost DECIMAL(20,10), "
    "rate_multiplier DECIMAL(10,4), account_rate_multiplier DECIMAL(10,4), billing_type SMALLINT, "
    "request_type SMALLINT, stream BOOLEAN, openai_ws_mode BOOLEAN, cache_ttl_overridden BOOLEAN, "
    "created_at TIMESTAMP"
)

ERROR_LOGS = (
    "id BIGINT, user_id BIGINT, api_key_id BIGINT, account_id BIGINT, group_id BIGINT, request_id STRING, "
    "client_request_id STRING, platform STRING, model STRING, request_path STRING, status_code INT, "
    "upstream_status_code INT, error_body STRING, error_message STRING, request_body STRING, duration_ms INT, "
    "is_count_tokens BOOLEAN, resolved BOOLEAN, "
    "upstream_errors ARRAY<STRUCT<at_unix_ms: BIGINT, account_id: BIGINT, upstream_status_code: INT, "
    "kind: STRING, message: STRING>>, created_at TIMESTAMP"
)

APP_USERS = (
    "id BIGINT, email STRING, username STRING, role STRING, status STRING, balance DECIMAL(20,8), "
    "total_recharged DECIMAL(20,8), balance_notify_threshold DECIMAL(20,8), balance_notify_threshold_type STRING, "
    "concurrency INT, rpm_limit INT, inviter_id BIGINT, created_at TIMESTAMP, deleted_at TIMESTAMP"
)

API_KEYS = (
    "id BIGINT, user_id BIGINT, group_id BIGINT, name STRING, status STRING, quota DECIMAL(20,8), "
    "rate_limit_5h DECIMAL(20,8), rate_limit_1d DECIMAL(20,8), rate_limit_7d DECIMAL(20,8), "
    "ip_whitelist ARRAY<STRING>, ip_blacklist ARRAY<STRING>, created_at TIMESTAMP, deleted_at TIMESTAMP"
)

UPSTREAM_ACCOUNTS = (
    "id BIGINT, name STRING, platform STRING, type STRING, status STRING, schedulable BOOLEAN, concurrency INT, "
    "rate_multiplier DECIMAL(10,4), proxy_id BIGINT, group_ids ARRAY<BIGINT>, model_mapping MAP<STRING,STRING>, "
    "extra STRING, expires_at TIMESTAMP, rate_limited_at TIMESTAMP, rate_limit_reset_at TIMESTAMP, "
    "overload_until TIMESTAMP, temp_unschedulable_until TIMESTAMP, auto_pause_on_expired BOOLEAN, "
    "created_at TIMESTAMP, deleted_at TIMESTAMP"
)

PLAN_GROUPS = (
    "id BIGINT, name STRING, platform STRING, subscription_type STRING, rate_multiplier DECIMAL(10,4), "
    "image_rate_multiplier DECIMAL(10,4), image_rate_independent BOOLEAN, daily_limit_usd DECIMAL(20,8), "
    "weekly_limit_usd DECIMAL(20,8), monthly_limit_usd DECIMAL(20,8), image_price_1k DECIMAL(20,8), "
    "image_price_2k DECIMAL(20,8), image_price_4k DECIMAL(20,8), rpm_limit INT, channel_id BIGINT, "
    "created_at TIMESTAMP, deleted_at TIMESTAMP"
)

USER_SUBSCRIPTIONS = (
    "id BIGINT, user_id BIGINT, group_id BIGINT, status STRING, starts_at TIMESTAMP, expires_at TIMESTAMP, "
    "assigned_by BIGINT, created_at TIMESTAMP, deleted_at TIMESTAMP"
)

MODEL_PRICES = (
    "price_id BIGINT, channel_id BIGINT, platform STRING, model STRING, min_tokens BIGINT, max_tokens BIGINT, "
    "tier_label STRING, input_price DECIMAL(20,12), output_price DECIMAL(20,12), cache_write_price DECIMAL(20,12), "
    "cache_read_price DECIMAL(20,12), cache_write_5m_price DECIMAL(20,12), cache_write_1h_price DECIMAL(20,12), "
    "input_price_priority DECIMAL(20,12), output_price_priority DECIMAL(20,12), image_output_price DECIMAL(20,12), "
    "per_request_price DECIMAL(20,12), long_context_threshold BIGINT, long_context_input_multiplier DECIMAL(10,4), "
    "long_context_output_multiplier DECIMAL(10,4), updated_at TIMESTAMP"
)

PAYMENT_ORDERS = (
    "id BIGINT, user_id BIGINT, user_email STRING, payment_type STRING, order_type STRING, status STRING, "
    "currency STRING, provider_instance_id STRING, amount DECIMAL(20,2), refund_amount DECIMAL(20,2), "
    "fee_rate DECIMAL(10,4), created_at TIMESTAMP, expires_at TIMESTAMP, paid_at TIMESTAMP"
)

AFFILIATE_LEDGER = (
    "id BIGINT, user_id BIGINT, source_user_id BIGINT, source_order_id BIGINT, action STRING, "
    "amount DECIMAL(20,8), frozen_until TIMESTAMP, created_at TIMESTAMP"
)

PROBE_HISTORY = (
    "id BIGINT, monitor_id BIGINT, model STRING, status STRING, latency_ms INT, ping_latency_ms INT, "
    "message STRING, checked_at TIMESTAMP"
)

MODERATION_LOGS = (
    "id BIGINT, user_id BIGINT, api_key_id BIGINT, group_id BIGINT, action STRING, flagged BOOLEAN, "
    "highest_category STRING, auto_banned BOOLEAN, category_scores MAP<STRING,DOUBLE>, input_hash STRING, "
    "input_excerpt STRING, created_at TIMESTAMP"
)

ERROR_RULES = (
    "rule_id BIGINT, name STRING, enabled BOOLEAN, priority INT, match_mode STRING, platforms ARRAY<STRING>, "
    "error_codes ARRAY<INT>, keywords ARRAY<STRING>, response_code INT, custom_message STRING, skip_monitoring BOOLEAN"
)

SYSTEM_EVENTS = "id BIGINT, logged_at TIMESTAMP, level STRING, component STRING, message STRING, fields STRING"

RESPONSE_CAPTURES = (
    "id BIGINT, api_key_id BIGINT, vendor STRING, model STRING, streamed BOOLEAN, body STRING, captured_at TIMESTAMP"
)

LEGACY_EXPORT = (
    "id BIGINT, source STRING, name STRING, email STRING, role INT, status INT, quota BIGINT, `group` STRING, github_id STRING, "
    "oidc_id STRING, created_at BIGINT, user_id BIGINT, key STRING, unlimited_quota BOOLEAN, remain_quota BIGINT, used_quota BIGINT, "
    "type INT, token_id BIGINT, channel_id BIGINT, model_name STRING, prompt_tokens INT, completion_tokens INT, amount BIGINT, "
    "money DECIMAL(20,2), payment_status STRING, used_user_id BIGINT, expired_time BIGINT, priority BIGINT"
)

SCHEMAS = {
    "usage_logs": USAGE_LOGS,
    "error_logs": ERROR_LOGS,
    "app_users": APP_USERS,
    "api_keys": API_KEYS,
    "upstream_accounts": UPSTREAM_ACCOUNTS,
    "plan_groups": PLAN_GROUPS,
    "user_subscriptions": USER_SUBSCRIPTIONS,
    "model_prices": MODEL_PRICES,
    "payment_orders": PAYMENT_ORDERS,
    "affiliate_ledger": AFFILIATE_LEDGER,
    "probe_history": PROBE_HISTORY,
    "moderation_logs": MODERATION_LOGS,
    "error_rules": ERROR_RULES,
    "system_events": SYSTEM_EVENTS,
    "response_captures": RESPONSE_CAPTURES,
    "legacy_export": LEGACY_EXPORT,
}

# Tables whose rows carry a soft-delete stamp.
SOFT_DELETED = ("app_users", "api_keys", "upstream_accounts", "plan_groups", "user_subscriptions")

# Tables of fixed small size that joins may broadcast.
FIXED_SMALL = ("plan_groups", "upstream_accounts", "model_prices")
