"""Turning raw feed messages into typed publication records.

Each message value should be one JSON object.  It is parsed once into a
VARIANT, and every record field is taken only when its JSON type is the
declared one: a missing key, a JSON null or a value of another type gives
null in that column alone.  `authors` may be an array of names or one bare
string (simulated records), which becomes a one-element list.  No schema is
inferred from the data, so one odd line cannot change how the others read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.functions.scalar import complete
from citeflow.schema import RECORD_FIELDS

# (column, JSON key, Spark type, variant types accepted for it)
_STRING = ("STRING",)
_STRINGS = ("ARRAY<STRING>", "ARRAY<VOID>")
_LONGS = ("ARRAY<BIGINT>", "ARRAY<VOID>")
FIELD_SPECS = [
    ("recid", "recid", "bigint", ("BIGINT",)),
    ("title", "title", "string", _STRING),
    ("authors", "authors", "array<string>", _STRINGS),
    ("co_authors", "co-authors", "array<string>", _STRINGS),
    ("references", "references", "array<bigint>", _LONGS),
    ("citations", "citations", "array<bigint>", _LONGS),
    ("creation_date", "creation_date", "string", _STRING),
    ("abstract", "abstract", "string", _STRING),
    ("free_keywords", "free_keywords", "array<string>", _STRINGS),
    ("standardized_keywords", "standardized_keywords", "array<string>", _STRINGS),
]


def _field(doc: Column, key: str, spark_type: str, accepted: tuple[str, ...]) -> Column:
    path = f"$['{key}']"
    kind = F.schema_of_variant(F.variant_get(doc, path, "variant"))
    return F.when(kind.isin(*accepted), F.try_variant_get(doc, path, spark_type))


def _authors(doc: Column) -> Column:
    path = "$['authors']"
    kind = F.schema_of_variant(F.variant_get(doc, path, "variant"))
    return (
        F.when(kind.isin(*_STRINGS), F.try_variant_get(doc, path, "array<string>"))
        .when(kind == "STRING", F.array(F.try_variant_get(doc, path, "string")))
    )


def json_document(value: str = "value") -> Column:
    """The text's JSON object; null when the text isn't exactly one object.

    The JSON reader stops after the first value, so the text is read as the
    first of two array elements: anything after the object moves or breaks the
    second one.  That is the text's own hash, which no text can hold.
    """
    end = F.hex(F.xxhash64(value))
    both = F.try_parse_json(F.concat(F.lit("["), F.col(value), F.lit(',"'), end, F.lit('"]')))
    alone = (F.try_variant_get(both, "$[1]", "string") == end) & F.variant_get(both, "$[2]", "variant").isNull()
    return F.when(F.col(value).rlike(r"^[\x20\t\r\n]*\{") & alone, F.variant_get(both, "$[0]", "variant"))


def is_json_object(value: str = "value") -> Column:
    """True when the text is exactly one JSON object."""
    return json_document(value).isNotNull()


def allow_repeated_keys(messages: DataFrame) -> None:
    """A repeated key doesn't make an object unreadable; the last value counts."""
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_records(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Every message with `readable` and the ten typed record fields added.

    Unreadable messages (null, empty, not a JSON object) keep null fields.
    """
    allow_repeated_keys(messages)

    def record(doc: Column) -> Column:
        fields = (_authors(doc) if name == "authors" else _field(doc, key, spark_type, accepted) for name, key, spark_type, accepted in FIELD_SPECS)
        return F.struct(doc.isNotNull().alias("readable"), *(field.alias(name) for field, name in zip(fields, RECORD_FIELDS, strict=True)))

    # Unnesting keeps the optimiser from parsing a message again for each condition on its fields.
    return messages.select(*messages.columns, F.inline(F.transform(F.array(json_document(value_col)), record)))


def read_publication_messages(messages: DataFrame) -> DataFrame:
    """One typed record per readable message: topic, offset and the ten fields."""
    return parse_records(messages).where("readable").select("topic", "kafka_offset", *RECORD_FIELDS)


def complete_records(messages: DataFrame) -> DataFrame:
    """Readable messages whose ten fields are all present with the right type."""
    return parse_records(messages).where(F.col("readable") & complete())


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that cannot become complete records, with the reason and value.

    'unreadable': null, empty or not a JSON object; 'incomplete': a field is
    missing, null or of the wrong type.
    """
    parsed = parse_records(messages)
    reason = F.when(~F.col("readable"), F.lit("unreadable")).when(~complete(), F.lit("incomplete"))
    return (
        parsed.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("topic", "kafka_partition", "kafka_offset", "reason", "value")
    )


def bare_string_authors(messages: DataFrame) -> DataFrame:
    """Complete records whose `authors` is one bare string (simulated records)."""
    allow_repeated_keys(messages)
    doc = json_document("value")
    kind = F.schema_of_variant(F.variant_get(doc, "$['authors']", "variant"))
    return complete_records(messages.withColumn("_authors_kind", kind)).where(
        F.col("_authors_kind") == "STRING"
    ).drop("_authors_kind")
