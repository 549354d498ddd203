"""JSON and text forms of transactions and index records, as column expressions.

Decoding parses each payload once into a VARIANT (``try_parse_json``) and
reads typed fields from it, so it runs inside the JVM for every row without
a Python UDF.  A field's JSON type is read with ``schema_of_variant``: that
tells a quoted number from a number, and a JSON ``null`` (``VOID``) from a
missing field, which the transaction rules treat differently.

Rules for a transaction payload:

* the value is a JSON object whose keys are among the six wire fields;
* ``pan`` is a non-null string, kept exactly as sent;
* ``amount`` is a number or a string holding one, with no non-zero digit past
  the second decimal, that fits ``decimal(18,2)``;
* ``txnDt`` is epoch milliseconds (an integer, possibly quoted) or ISO-8601
  date-time text with a zone;
* ``channel`` is an integer from -128 to 127, 0 when missing;
* ``accountId`` is a 64-bit integer, possibly quoted, 0 when missing;
* ``txnNo`` is a string, null when missing;
* an explicit JSON ``null`` in ``channel``, ``accountId`` or ``txnNo`` is
  kept as null, so that encoding a row and decoding it gives the row back.

Anything else, including JSON nulls, empty or malformed payloads and arrays,
is invalid and gets a non-null ``error``.  The JSON literal ``null`` as the
whole payload is neither: it is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwindows.config import AMOUNT_TYPE, RESULT_TEXT_PREFIX, TXN_FIELDS

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTEGER_TEXT = r"^-?[0-9]+$"
# ISO-8601 date-time with a zone designator (Z or an offset).
_ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
# The layout the producer writes: the six fields in wire order, no spaces,
# strings without escapes or control characters, strict JSON numbers that
# fit their types.  Such a payload is decoded with a typed from_json; any
# other payload takes the general path through a VARIANT.
_CANONICAL = (
    r'^\{"txnNo":"[^"\\\x00-\x1f]*","channel":-?(0|[1-9][0-9]{0,2}),"pan":"[^"\\\x00-\x1f]*",'
    r'"accountId":-?(0|[1-9][0-9]{0,17}),"amount":-?(0|[1-9][0-9]{0,15})(\.[0-9]{1,2})?,'
    r'"txnDt":-?(0|[1-9][0-9]{0,14})\}$'
)
_CANONICAL_SCHEMA = "txnNo string, channel bigint, pan string, accountId bigint, amount decimal(18,2), txnDt bigint"
# Start of the error of a payload with other fields than the six.
UNKNOWN_FIELD = "unknown field: "
# Range of timestamps Spark can hold: years 0001 to 9999, in epoch ms.
_MIN_MS = -62135596800000
_MAX_MS = 253402300799999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _type_of(field: Column) -> Column:
    return F.schema_of_variant(field)


def _as(field: Column, type_name: str) -> Column:
    return F.try_variant_get(field, "$", type_name)


# An amount with a non-zero digit past the second decimal, however far behind:
# its own text, and where it stands in a payload.
_FINER = r"-?[0-9]*\.[0-9]{2}[0-9]*[1-9][0-9]*"
_FINER_AMOUNT = rf'"amount"\s*:\s*"?{_FINER}"?\s*[,}}]'


def _finer_amount(text: Column, amount: Column, kind: Column, unknown_fields: bool) -> Column:
    """Whether a payload's amount is finer than two decimals.

    An unknown field may hold an amount of its own, so the amount is then read
    as parsed.  Numbers with too many digits are parsed as doubles, which keep
    fewer digits than the payload has.
    """
    in_payload = text.rlike(_FINER_AMOUNT)
    if not unknown_fields:
        return in_payload
    return F.coalesce(_as(amount, "string").rlike(rf"^{_FINER}$"), F.lit(False)) | ((kind == "DOUBLE") & in_payload)


def _is_one_value(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else.

    The parser ignores what follows the first value, so the text is parsed
    inside an array and inside an object, and what comes after it in both must
    still be found there.
    """
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$[1]", "int")
    named = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"p":'), text, F.lit(',"z":0}'))), "$.z", "int")
    return F.coalesce((listed == 0) & (named == 0), F.lit(False))


def decode_payloads(df: DataFrame, value: str = "value", fast_path: bool = True, unknown_fields: bool = False) -> DataFrame:
    """Add the decoded transaction columns, ``skip`` and ``error`` to a DataFrame of payloads.

    Adds ``txn_no, channel, pan, account_id, amount, txn_ts`` (all null when
    the payload is invalid), ``skip`` (the payload is the JSON literal null)
    and ``error`` (why it is invalid, or null).  The work is split into
    projections so that each payload is parsed once and each field's JSON
    type is read once.  With ``fast_path``, payloads in the producer's exact
    layout skip the VARIANT and are read with a typed ``from_json``; both
    paths give the same rows.  With ``unknown_fields``, fields of the object
    that are none of the six do not matter: a payload decodes as if it did not
    have them.
    """
    names = {"pan": "pan", "amount": "amount", "txnDt": "dt", "channel": "channel", "accountId": "account", "txnNo": "txn_no"}
    staged = df.withColumn("_text", F.col(value).cast("string"))
    if fast_path:
        staged = staged.withColumn("_canon", F.coalesce(F.col("_text").rlike(_CANONICAL), F.lit(False)))
        staged = staged.withColumn("_fast", F.when(F.col("_canon"), F.from_json("_text", _CANONICAL_SCHEMA)))
        quick = (
            F.col("_canon")
            & F.col("_fast.channel").between(-128, 127)
            & F.col("_fast.txnDt").between(_MIN_MS, _MAX_MS)
            & F.col("_fast.amount").isNotNull()
        )
        staged = staged.withColumn("_quick", F.coalesce(quick, F.lit(False)))
    else:
        staged = staged.withColumns({"_quick": F.lit(False), "_fast": F.from_json(F.lit(None).cast("string"), _CANONICAL_SCHEMA)})
    staged = staged.withColumn("_parsed", F.when(~F.col("_quick") & _is_one_value(F.col("_text")), F.try_parse_json("_text")))
    staged = staged.withColumns(
        {
            "_obj": F.try_variant_get("_parsed", "$", "map<string,variant>"),
            "_is_null": F.coalesce(F.is_variant_null("_parsed"), F.lit(False)),
        }
    )
    staged = staged.withColumns({f"_f_{short}": F.element_at("_obj", F.lit(wire)) for wire, short in names.items()})
    staged = staged.withColumns({f"_t_{short}": _type_of(F.col(f"_f_{short}")) for short in names.values()})

    def f(short: str) -> Column:
        return F.col(f"_f_{short}")

    def t(short: str) -> Column:
        return F.col(f"_t_{short}")

    staged = staged.withColumns(
        {
            "_amount_fine": _as(f("amount"), "decimal(38,18)"),
            "_amount_2": _as(f("amount"), AMOUNT_TYPE.simpleString()),
            "_dt_str": _as(f("dt"), "string"),
            "_channel_val": _as(f("channel"), "bigint"),
            "_account_str": _as(f("account"), "string"),
        }
    )
    amount_is_value = t("amount").isin(*_INTEGRAL, "FLOAT", "DOUBLE", "STRING") | t("amount").startswith("DECIMAL")
    amount_ok = (
        amount_is_value
        & F.col("_amount_fine").isNotNull()
        & F.col("_amount_2").isNotNull()
        & (F.col("_amount_fine") == F.col("_amount_2"))
        & ~_finer_amount(F.col("_text"), f("amount"), t("amount"), unknown_fields)
    )
    dt_str = F.col("_dt_str")
    dt_ms = (
        F.when(t("dt").isin(*_INTEGRAL), _as(f("dt"), "bigint"))
        .when((t("dt") == "STRING") & dt_str.rlike(_INTEGER_TEXT), dt_str.try_cast("bigint"))
        .when((t("dt") == "STRING") & dt_str.rlike(_ISO_WITH_ZONE), F.unix_millis(dt_str.try_cast("timestamp")))
    )
    account_str = F.col("_account_str")
    account_val = (
        F.when(t("account").isin(*_INTEGRAL), _as(f("account"), "bigint"))
        .when((t("account") == "STRING") & account_str.rlike(_INTEGER_TEXT), account_str.try_cast("bigint"))
    )
    staged = staged.withColumns({"_dt_ms": dt_ms, "_account_val": account_val})

    dt_ok = F.col("_dt_ms").isNotNull() & F.col("_dt_ms").between(_MIN_MS, _MAX_MS)
    def absent_or_null(short: str) -> Column:
        return f(short).isNull() | (t(short) == "VOID")

    channel_ok = absent_or_null("channel") | (t("channel").isin(*_INTEGRAL) & F.col("_channel_val").between(-128, 127))
    account_ok = absent_or_null("account") | F.col("_account_val").isNotNull()
    txn_no_ok = absent_or_null("txn_no") | (t("txn_no") == "STRING")
    unknown = F.array_except(F.map_keys("_obj"), F.array(*[F.lit(w) for w in TXN_FIELDS]))

    # The first rule a payload breaks names its error.
    error = (
        F.when(F.col("_quick"), F.lit(None).cast("string"))
        .when(F.col(value).isNull(), F.lit("value is null"))
        .when(F.trim("_text") == "", F.lit("empty payload"))
        .when(F.col("_parsed").isNull(), F.lit("malformed JSON"))
        .when(F.col("_is_null"), F.lit(None).cast("string"))
        .when(F.col("_obj").isNull(), F.lit("not a JSON object"))
    )
    if not unknown_fields:
        error = error.when(F.size(unknown) > 0, F.concat(F.lit(UNKNOWN_FIELD), F.array_join(unknown, ",")))
    checks = [
        ("pan", "pan", t("pan") == "STRING", "pan is not a string"),
        ("amount", "amount", amount_ok, "amount is not a decimal(18,2) number"),
        ("dt", "txnDt", dt_ok, "txnDt is not epoch ms or ISO-8601 with zone"),
    ]
    for short, wire, ok, bad in checks:
        error = (
            error.when(f(short).isNull(), F.lit(f"{wire} missing"))
            .when(t(short) == "VOID", F.lit(f"{wire} is null"))
            .when(~ok, F.lit(bad))
        )
    error = (
        error.when(~channel_ok, F.lit("channel is not an integer in -128..127"))
        .when(~account_ok, F.lit("accountId is not a 64-bit integer"))
        .when(~txn_no_ok, F.lit("txnNo is not a string"))
    )
    staged = staged.withColumns({"error": error, "skip": F.col("_is_null")})
    good = F.col("error").isNull() & ~F.col("skip")
    quick = F.col("_quick")
    decoded = F.struct(
        F.when(quick, F.col("_fast.txnNo")).when(good, _as(f("txn_no"), "string")).alias("txn_no"),
        F.when(quick, F.col("_fast.channel"))
        .when(good & f("channel").isNull(), F.lit(0))
        .when(good, F.col("_channel_val"))
        .cast("tinyint")
        .alias("channel"),
        F.when(quick, F.col("_fast.pan")).when(good, _as(f("pan"), "string")).alias("pan"),
        F.when(quick, F.col("_fast.accountId"))
        .when(good & f("account").isNull(), F.lit(0))
        .when(good, F.col("_account_val"))
        .cast("bigint")
        .alias("account_id"),
        F.when(quick, F.col("_fast.amount")).when(good, F.col("_amount_2")).alias("amount"),
        F.when(quick, F.timestamp_millis("_fast.txnDt")).when(good, F.timestamp_millis("_dt_ms")).alias("txn_ts"),
        F.col("skip"),
        F.col("error"),
    )
    # The decoded columns leave through a one-row generator: Catalyst does not
    # inline the decoding expressions into later filters, windows or
    # aggregates, which would otherwise repeat them many times over.
    keep = [c for c in df.columns]
    return staged.select(*keep, F.inline(F.array(decoded)))


def transaction_json(
    txn_no: Column | str = "txn_no",
    channel: Column | str = "channel",
    pan: Column | str = "pan",
    account_id: Column | str = "account_id",
    amount: Column | str = "amount",
    txn_ts: Column | str = "txn_ts",
) -> Column:
    """The wire payload of a transaction: six fields in order, nulls written as null.

    ``amount`` keeps exactly two decimals (its ``decimal(18,2)`` scale) and the
    event time is integer epoch milliseconds.
    """
    payload = F.struct(
        _col(txn_no).cast("string").alias("txnNo"),
        _col(channel).cast("tinyint").alias("channel"),
        _col(pan).cast("string").alias("pan"),
        _col(account_id).cast("bigint").alias("accountId"),
        _col(amount).cast(AMOUNT_TYPE).alias("amount"),
        F.unix_millis(_col(txn_ts)).alias("txnDt"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def result_json(pan: Column | str = "pan", amount: Column | str = "txn_amount", count: Column | str = "txn_count") -> Column:
    """The wire form of an index record; the absent measure is an explicit null."""
    payload = F.struct(
        _col(pan).alias("pan"),
        _col(amount).alias("last24HourTxnAmount"),
        _col(count).alias("last24HourTxnCount"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def result_text(pan: Column | str = "pan", amount: Column | str = "txn_amount", count: Column | str = "txn_count") -> Column:
    """The text form of an index record, printing an absent measure as ``null``."""
    return F.concat(
        F.lit(RESULT_TEXT_PREFIX),
        F.coalesce(_col(pan), F.lit("null")),
        F.lit("', last24HourTxnAmount="),
        F.coalesce(_col(amount).cast("string"), F.lit("null")),
        F.lit(", last24HourTxnCount="),
        F.coalesce(_col(count).cast("string"), F.lit("null")),
        F.lit("}"),
    )
