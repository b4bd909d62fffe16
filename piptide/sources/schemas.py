"""Schema definitions for the input tables and the intermediate tables passed between jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()

BAR_KEY = ("pair", "bar_date")
PRICE_COLUMNS = ("open", "high", "low", "close")

# Daily model features, in feature vector order.
MODEL_FEATURES = (
    "log_return",
    "sentiment",
    "sentiment_7d_mean",
    "log_return_7d_mean",
    "log_return_7d_std",
    "close_30d_ma",
    "close_30d_std",
    "daily_range",
    "open_close_change",
    "rsi",
    "macd",
    "macd_hist",
    "macd_signal",
    "atr",
    "bb_pos",
    "sentiment_delta",
    "sentiment_7d_std",
    "confluence",
    "return_x_sentiment",
)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_BAR_FIELDS = {
    "pair": _TEXT,
    "bar_date": _DATE,
    **dict.fromkeys(PRICE_COLUMNS, _DOUBLE),
}

NEWS_RECORDS = _schema(
    record_id=_LONG,
    file_date=_DATE,
    landed_at=_TIME,
    raw_date=_TEXT,
    numarts=_LONG,
    themes=_TEXT,
    locations=_TEXT,
    tone=_TEXT,
    sourceurls=_TEXT,
)
STORED_PAGES = _schema(fetch_id=_LONG, url=_TEXT, fetched_at=_TIME, html=_TEXT)
# Raw response bodies in their original character encoding.
PAGE_BYTES = _schema(fetch_id=_LONG, url=_TEXT, fetched_at=_TIME, content=BinaryType())
RAW_ARTICLES = _schema(
    article_id=_LONG,
    raw_date=_TEXT,
    url=_TEXT,
    title=_TEXT,
    text=_TEXT,
    success=_BOOLEAN,
    numarts=_LONG,
    tone=_TEXT,
)
ARTICLE_LOGITS = _schema(
    article_id=_LONG, published_at=_TIME, scored_at=_TIME, logits=ArrayType(_DOUBLE)
)
TERM_WEIGHTS = _schema(
    term=_TEXT, w_positive=_DOUBLE, w_negative=_DOUBLE, w_neutral=_DOUBLE
)
LANGUAGE_MODELS = _schema(model_id=_LONG, tokenizer_json=_TEXT, model_onnx=BinaryType())
PRICE_BARS = _schema(**_BAR_FIELDS, loaded_at=_TIME)
PRICE_PAYLOADS = _schema(
    payload_id=_LONG, pair=_TEXT, fetched_at=_TIME, output_size=_TEXT, body=_TEXT
)
PAIR_WATCHLIST = _schema(
    pair=_TEXT, countries=ArrayType(_TEXT), keywords=ArrayType(_TEXT)
)
MODEL_RUNS = _schema(
    run_id=_LONG,
    model_type=_TEXT,
    params=_schema(
        window_size=_INT, learning_rate=_DOUBLE, max_depth=_INT, hidden_size=_INT
    ),
    history=_TEXT,
)
RUN_PREDICTIONS = _schema(
    run_id=_LONG,
    pair=_TEXT,
    target_date=_DATE,
    p_sell=_DOUBLE,
    p_hold=_DOUBLE,
    p_buy=_DOUBLE,
    logged_at=_TIME,
)

# Maps schema column names to their news feed aliases. Any input may use either name.
FEED_COLUMN_NAMES = {
    "raw_date": "DATE",
    "numarts": "NUMARTS",
    "themes": "THEMES",
    "locations": "LOCATIONS",
    "tone": "TONE",
    "sourceurls": "SOURCEURLS",
}

INPUT_TABLES = {
    "news_records": NEWS_RECORDS,
    "stored_pages": STORED_PAGES,
    "raw_articles": RAW_ARTICLES,
    "article_logits": ARTICLE_LOGITS,
    "term_weights": TERM_WEIGHTS,
    "price_bars": PRICE_BARS,
    "price_payloads": PRICE_PAYLOADS,
    "pair_watchlist": PAIR_WATCHLIST,
    "model_runs": MODEL_RUNS,
    "run_predictions": RUN_PREDICTIONS,
}

BARS = _schema(**_BAR_FIELDS)
PRICE_HISTORY = _schema(**_BAR_FIELDS, payload_id=_LONG, fetched_at=_TIME, change=_TEXT)
CLEANED_ARTICLES = _schema(
    article_id=_LONG, piece=_INT, news_date=_TEXT, url=_TEXT, title=_TEXT, text=_TEXT
)
MERGED_SERIES = _schema(**_BAR_FIELDS, sentiment=_DOUBLE)
# label_date is the date of the closing price that determines the label; the label is not available before then.
FEATURE_TABLE = _schema(
    **_BAR_FIELDS
    | dict.fromkeys(("sentiment", *MODEL_FEATURES), _DOUBLE)
    | {"confluence": _INT},
    fwd_return=_DOUBLE,
    label=_INT,
    label_date=_DATE,
)
SCALER = _schema(
    pair=_TEXT, observations=_LONG, mean=ArrayType(_DOUBLE), scale=ArrayType(_DOUBLE)
)
