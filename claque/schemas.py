"""Schema definitions for all dataset and warehouse tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_COUNT = LongType()
_RATIO = DoubleType()
_TIME = TimestampNTZType()


def _schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(*column) for column in columns.items())]
    )


def _replace_type(
    schema: StructType, old_type: DataType, new_type: DataType
) -> StructType:
    return _schema(
        **{f.name: new_type if f.dataType == old_type else f.dataType for f in schema}
    )


def with_run_at(schema: StructType) -> StructType:
    """Return the schema with a ``run_at`` column, for history tables that span multiple runs."""
    return _schema(*schema, run_at=_TIME)


ID_COLUMNS = ("conversation_id_str", "id_str", "user_id_str")
COUNTER_COLUMNS = ("favorite_count", "quote_count", "reply_count", "retweet_count")

TWEET = _schema(
    conversation_id_str=_TEXT,
    created_at=_TIME,
    favorite_count=_COUNT,
    full_text=_TEXT,
    id_str=_TEXT,
    lang=_TEXT,
    quote_count=_COUNT,
    reply_count=_COUNT,
    retweet_count=_COUNT,
    tweet_url=_TEXT,
    user_id_str=_TEXT,
    username=_TEXT,
    in_reply_to_screen_name_1=_TEXT,
    location_1=_TEXT,
)
FETCHED_TWEET = _schema(*TWEET, fetched_at=_TIME)
PROTECTED_FILE = _replace_type(TWEET, _TIME, _TEXT)
ARCHIVED_TWEET = with_run_at(PROTECTED_FILE)
RAW_RECORD = _schema(
    record_id=_COUNT, file_name=_TEXT, header_line=_TEXT, csv_record=_TEXT
)
INGESTED_TWEET = _schema(RAW_RECORD["record_id"], *TWEET)
REJECTED_RECORD = _schema(
    record_id=_COUNT, file_name=_TEXT, reason=_TEXT, csv_record=_TEXT
)

ACTIVITY_REPORT = _schema(
    username=_TEXT,
    tweet_count=_COUNT,
    retweet_count=_COUNT,
    reply_count=_COUNT,
    engagement=_COUNT,
    engagement_rate=_RATIO,
)
CURRENT_ACTIVITY = _schema(*ACTIVITY_REPORT, first_run_at=_TIME, last_run_at=_TIME)
BUZZER_REPORT = _schema(
    *ACTIVITY_REPORT, retweet_engagement=_RATIO, reply_engagement=_RATIO
)
JOINED_REPORT = _schema(
    username=_TEXT,
    tweet_count_buzzers=_COUNT,
    retweet_count_buzzers=_COUNT,
    reply_count_buzzers=_COUNT,
    engagement_buzzers=_COUNT,
    engagement_rate_buzzers=_RATIO,
    retweet_engagement=_RATIO,
    reply_engagement=_RATIO,
    tweet_count_user_activity=_COUNT,
    retweet_count=_COUNT,
    reply_count=_COUNT,
    engagement_user_activity=_COUNT,
    engagement_rate_user_activity=_RATIO,
)

DATASET = {
    "tweets": FETCHED_TWEET,
    "tweet_updates": FETCHED_TWEET,
    "raw_tweets": RAW_RECORD,
    "encrypted_tweets": ARCHIVED_TWEET,
    "activity_reports": with_run_at(ACTIVITY_REPORT),
    "buzzer_reports": with_run_at(BUZZER_REPORT),
    "account_reviews": _schema(
        review_id=_COUNT, username=_TEXT, is_buzzer=BooleanType(), reviewed_at=_TIME
    ),
    "erasure_requests": _schema(
        request_id=_COUNT, user_id_str=_TEXT, requested_at=_TIME
    ),
}


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and primary key of a warehouse table."""

    name: str
    schema: StructType
    key: str


def _warehouse_table(
    name: str, source_schema: StructType, primary_key: str
) -> TableSpec:
    return TableSpec(
        name, _replace_type(source_schema, _COUNT, IntegerType()), primary_key
    )


USER_ACTIVITY = _warehouse_table("user_activity", ACTIVITY_REPORT, "username")
POTENTIAL_BUZZERS = _warehouse_table("potential_buzzers", BUZZER_REPORT, "username")
BUZZERS_USER_ACTIVITY = _warehouse_table(
    "buzzers_user_activity", JOINED_REPORT, "username"
)
ENCRYPTED_DATA = _warehouse_table("encrypted_data", TWEET, "conversation_id_str")
