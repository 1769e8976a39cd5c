"""Validate stored responses from the observation APIs and extract their readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get_json_object,
    json_object_keys,
    lit,
    posexplode,
    split,
    when,
)

from freshet.functions.json_text import (
    field,
    is_whole_object,
    parse_object_fields,
    decode_utf8,
)
from freshet.functions.text import number
from freshet.functions.values import prevent_filter_pushdown, null_to_zero
from freshet.sources.datasets import DATASETS, TIME_COLUMNS

# Substrings that identify a rejected request in any response format, checked in this order.
REJECTION_MARKERS = {
    "quota_exceeded": (
        "LIMITED_NUMBER_OF_SERVICE_REQUESTS_EXCEEDS",
        "<returnReasonCode>22<",
    ),
    "per_second_limit": (
        "LIMITED_NUMBER_OF_SERVICE_REQUESTS_PER_SECOND",
        "<returnReasonCode>23<",
    ),
    "unauthorized": (
        "SERVICE_KEY_IS_NOT_REGISTERED",
        "SERVICE_ACCESS_DENIED",
        "SERVICE_KEY_IS_NULL",
    ),
}
# The API gateway's envelope key, and the result codes used by the gateway and the services.
GATEWAY_KEY = "OpenAPI_ServiceResponse"
SUCCESS_CODES = ("00", "0", "0000")
NO_DATA_CODE = "03"
QUOTA_CODE = "22"
RATE_CODE = "23"
UNAUTHORIZED_CODES = ("20", "30", "31", "32")


def _classify_error(body: Column, result_code: Column) -> Column:
    reason_code = get_json_object(
        body, f"$.{GATEWAY_KEY}.cmmMsgHeader.returnReasonCode"
    )
    gateway_error = (
        when(reason_code == QUOTA_CODE, "quota_exceeded")
        .when(reason_code == RATE_CODE, "per_second_limit")
        .when(reason_code.isin(*UNAUTHORIZED_CODES), "unauthorized")
        .otherwise(concat_ws("", lit("gateway_"), reason_code))
    )
    error = when(~body.rlike(r"\P{IsWhite_Space}"), "empty_body")
    for error_type, markers in REJECTION_MARKERS.items():
        for marker in markers:
            error = error.when(body.contains(marker), error_type)
    is_failure = ~result_code.isin(*SUCCESS_CODES, NO_DATA_CODE)
    return (
        error.when(~is_whole_object(body), "bad_json")
        .when(array_contains(json_object_keys(body), GATEWAY_KEY), gateway_error)
        .when(result_code == QUOTA_CODE, "quota_exceeded")
        .when(is_failure, concat(lit("result_"), result_code))
    )


def _parse_responses(responses: DataFrame) -> DataFrame:
    body = col("text")
    result_code = coalesce(
        get_json_object(body, "$.response.header.resultCode"), lit("00")
    )
    return (
        responses.select("file_path", decode_utf8(col("payload")).alias("text"))
        .withColumn("code", prevent_filter_pushdown(result_code))
        .withColumn(
            "problem", prevent_filter_pushdown(_classify_error(body, col("code")))
        )
        .withColumn("has_data", col("problem").isNull() & (col("code") != NO_DATA_CODE))
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return the ``problem`` or reported row count of each response (``file_path``, ``payload``)."""
    reported_count = number(
        get_json_object("text", "$.response.body.totalCount")
    ).try_cast("bigint")
    total_count = when(
        col("problem").isNull(), null_to_zero(when(col("has_data"), reported_count))
    )
    return _parse_responses(responses).select(
        "file_path", "problem", total_count.alias("total_count")
    )


def extract_items(responses: DataFrame) -> DataFrame:
    """Explode valid responses into one row per item. Paths must be ``response/<dataset>/...``.

    The APIs return an array either directly or nested under ``item``. A single item is returned
    as an object rather than a one-element array.
    """
    items = col("items")
    nested_items = col("inner")
    json_array = (
        when(items.startswith("["), items)
        .when(nested_items.startswith("["), nested_items)
        .when(
            nested_items.startswith("{") & (nested_items != "{}"),
            concat(lit("["), nested_items, lit("]")),
        )
    )
    items_df = (
        _parse_responses(responses)
        .filter("has_data")
        .withColumn("items", get_json_object("text", "$.response.body.items"))
        .withColumn("inner", get_json_object(items, "$.item"))
        .select(
            "file_path",
            split("file_path", "/")[1].alias("dataset"),
            posexplode(from_json(json_array, "array<string>")).alias(
                "index", "item_json"
            ),
        )
        .withColumn("fields", parse_object_fields(col("item_json")))
    )
    fields = col("fields")
    measure = coalesce(
        *(
            when(col("dataset") == d.name, field(fields, d.main_measure))
            for d in DATASETS
        )
    )
    return items_df.withColumn("measure", measure).select(
        "file_path",
        (col("index") + 1).alias("item_no"),
        "dataset",
        coalesce(*(field(fields, name) for name in TIME_COLUMNS)).alias("time_text"),
        number(col("measure")).alias("reading"),
        "item_json",
    )
