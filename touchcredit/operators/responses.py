"""Parse raw scorer responses into credit rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    from_json,
    get,
    isnull,
    posexplode,
    struct,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from touchcredit.functions.columns import prevent_pushdown
from touchcredit.operators.ordered import OrderedGroups, next_non_null
from touchcredit.tables import CREDIT, to_ddl

# Numbers are read as variants because a typed read would also accept strings such as "200".
RESPONSE_FIELDS = {
    "statusCode": "variant",
    "value": "array<struct<conversion_id: string, session_id: string, ihc: variant>>",
}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

OUTCOME = """CASE
    WHEN body IS NULL THEN 'no_answer'
    WHEN answer IS NULL THEN 'not_json'
    WHEN status_code IS DISTINCT FROM 200 THEN 'bad_status'
    WHEN value IS NULL OR exists(value, e -> e.conv_id IS NULL OR e.session_id IS NULL OR e.ihc IS NULL)
        THEN 'bad_value'
    ELSE 'usable'
END"""
USABLE = "outcome = 'usable'"

ELEMENT_ORDER = ("response_id", "position")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate a response log and parse each body.

    Parsing is ten times as expensive as shuffling, so duplicates are dropped first. The shuffle also
    balances the work across partitions, even when the log has few files.
    """
    return parse_bodies(responses.distinct())


def parse_bodies(responses: DataFrame) -> DataFrame:
    """Add each body's `outcome`, its integer `status_code` and, if it is usable, its `value`.

    Validation is all-or-nothing: a usable response has status 200 and an array of complete elements.
    Malformed bodies never fail the job. For duplicate JSON keys, the last value is used.
    """
    element_expr = f"struct(e.conversion_id AS conv_id, e.session_id AS session_id, {_variant_to_double('e.ihc')} AS ihc)"
    return (
        responses.withColumn("framed", try_parse_json(_wrap_body_with_sentinel()))
        .withColumn("answer", prevent_pushdown(_parse_response_fields()))
        .withColumn("status", expr(_variant_to_double("answer.statusCode")))
        .withColumn(
            "status_code",
            expr("IF(status = rint(status), try_cast(status AS INT), NULL)"),
        )
        .withColumn("value", expr(f"transform(answer.value, e -> {element_expr})"))
        .withColumn("outcome", expr(OUTCOME))
        .selectExpr(
            *responses.columns,
            "outcome",
            "status_code",
            f"IF({USABLE}, value, NULL) AS value",
        )
    )


def _wrap_body_with_sentinel() -> Column:
    """Wrap the body in a JSON array, followed by its own hash as a sentinel that it cannot contain.

    Spark's parsers ignore anything after the first JSON value. The sentinel verifies that there is exactly one.
    """
    return expr("concat('[', body, ',', xxhash64(body), ']')")


def _parse_response_fields() -> Column:
    """Parse the response fields from a body that is a single JSON object.

    The variant parser rejects duplicate keys, so rejected bodies fall back to field-by-field parsing.
    """
    is_single_value = expr("try_variant_get(framed, '$[1]', 'bigint') = xxhash64(body)")
    parsed = try_variant_get("framed", "$[0]", f"struct<{to_ddl(RESPONSE_FIELDS)}>")
    sentinel = get(
        from_json(_wrap_body_with_sentinel(), "array<string>", STRICT_JSON), 1
    )
    has_duplicate_keys = (
        isnull("framed")
        & col("body").rlike(r"^\s*\{")
        & (sentinel == xxhash64("body").cast("string"))
    )
    fields = (
        from_json("body", to_ddl({name: dtype}))[name].alias(name)
        for name, dtype in RESPONSE_FIELDS.items()
    )
    return when(is_single_value, parsed).when(has_duplicate_keys, struct(*fields))


def _variant_to_double(variant: str) -> str:
    return f"IF(schema_of_variant({variant}) IN ('STRING', 'BOOLEAN'), NULL, try_cast({variant} AS DOUBLE))"


def rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return unusable responses with their raw body and rejection reason."""
    return decoded.where(f"NOT {USABLE}").selectExpr(
        "response_id", "batch_id", "outcome AS reason", "body"
    )


def explode_credit_elements(decoded: DataFrame) -> DataFrame:
    """Explode usable responses into one credit row per array element, with its 1-based `position`."""
    elements = decoded.select(
        "response_id", posexplode("value").alias("index", "element")
    )
    return elements.selectExpr("response_id", "index + 1 AS position", "element.*")


def first_per_pair(elements: DataFrame) -> DataFrame:
    """Deduplicate by conversion and session, keeping the first element of the earliest response."""
    return _deduplicate_pairs(elements, "min")


def latest_per_pair(elements: DataFrame) -> DataFrame:
    """Deduplicate by conversion and session, keeping the last element of the latest response."""
    return _deduplicate_pairs(elements, "max")


def _deduplicate_pairs(elements: DataFrame, agg_func: str) -> DataFrame:
    deduplicated = elements.groupBy(*CREDIT.key).agg(
        expr(f"{agg_func}(struct(response_id, position, ihc)) AS chosen")
    )
    return deduplicated.select(*CREDIT.key, "chosen.*")


def credit_history(elements: DataFrame) -> DataFrame:
    """Return all elements, with a `newest` flag marking those that `latest_per_pair` would keep."""
    versions = OrderedGroups.of(elements, CREDIT.key, ELEMENT_ORDER).measure(
        successor=next_non_null("response_id")
    )
    return versions.rows().selectExpr(*elements.columns, "successor IS NULL AS newest")


def batch_outcomes(decoded: DataFrame) -> DataFrame:
    """Summarize attempts per batch. `status` is `first_try` or `retried` on success, and `resend` otherwise."""
    batches = decoded.groupBy("batch_id").agg(
        expr("count(*) AS attempts"),
        expr(f"count_if(NOT {USABLE}) AS failures"),
        expr(f"min(IF({USABLE}, response_id, NULL)) AS first_usable_id"),
        expr("min(response_id) AS first_id"),
        expr("max(received_at) AS last_received_at"),
    )
    status_expr = """CASE
        WHEN first_usable_id IS NULL THEN 'resend'
        WHEN first_usable_id = first_id THEN 'first_try'
        ELSE 'retried'
    END AS status"""
    return batches.selectExpr(
        "batch_id",
        "attempts",
        "failures",
        "first_usable_id",
        status_expr,
        "last_received_at",
    )
