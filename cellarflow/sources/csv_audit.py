"""Detection of malformed CSV records that the readers would silently repair.

The readers drop extra fields, fill missing fields with null and treat stray quotes as literals, so
that one bad record never fails a load. This module reports those records for the data producer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarflow.sources.dialects import BYTE_ORDER_MARK, Dialect
from cellarflow.sources.records import read_records

_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'


def audit_csv(
    spark: SparkSession, path: str, dialect: Dialect = Dialect()
) -> DataFrame:
    """Return the ``record_no``, ``n_fields``, ``faults`` and raw ``record`` of each malformed record.

    ``faults`` is a comma-separated list of all failed checks, in this order:

    * ``extra_fields`` or ``missing_fields``: the record has more or fewer fields than the header;
    * ``stray_quote``: a quote is unclosed, appears in an unquoted field, or is followed by trailing text;
    * ``undecodable``: the record contains a replacement character, from this read or an earlier conversion;
    * ``repeated_header``: the record equals the header, ignoring quotes, as happens when files are concatenated.

    Each file is split across tasks, and only the lines of multiline records are shuffled.
    """
    header, records = read_records(spark, path, dialect)
    record = F.col("record")
    n_fields = F.col("n_fields")
    separator = rf"\x{ord(dialect.separator):02x}"
    field_pattern = f'(?:{_OPEN_QUOTE_PATTERN}"|[^"{separator}]*+)'
    fault_conditions = {
        "extra_fields": n_fields > len(header),
        "missing_fields": n_fields < len(header),
        "stray_quote": ~record.rlike(
            rf"\A(?:{field_pattern}{separator})*+{field_pattern}\z"
        ),
        "undecodable": record.contains("\N{REPLACEMENT CHARACTER}"),
        "repeated_header": _strip_quotes_and_bom(record)
        == _strip_quotes_and_bom(F.lit(dialect.separator.join(header))),
    }
    text_outside_quotes = F.regexp_replace(
        record, rf'(?:\A|(?<={separator})){_OPEN_QUOTE_PATTERN}"?', ""
    )
    return (
        records.withColumn(
            "n_fields", F.regexp_count(text_outside_quotes, F.lit(separator)) + 1
        )
        .withColumn(
            "faults",
            F.concat_ws(
                ",",
                *(
                    F.when(condition, name)
                    for name, condition in fault_conditions.items()
                ),
            ),
        )
        .filter(F.col("faults") != "")
        .select("record_no", "n_fields", "faults", "record")
    )


def _strip_quotes_and_bom(record: Column) -> Column:
    return F.replace(F.replace(record, F.lit('"')), F.lit(BYTE_ORDER_MARK))
