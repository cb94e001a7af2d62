"""Look up each word of a text in a table, such as a lexicon or a list of tracked keywords."""

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from moodwire.operators import joins

# Limit on the table's serialized JSON size. Fits a lexicon of about 200,000 words.
MAX_INLINE_BYTES = 12 * 1024 * 1024

_PROBE_ROWS = 10_000
_PROBE_ROW_BYTES = 1_000
_WORDS_PER_BUCKET = 3


class WordLookup:
    """Maps arrays of words to values from a lookup table with one row per ``word``.

    A table within the size limit is inlined as a literal in the query plan, so lookups need no
    shuffle and work on streams. Larger tables fall back to a join with the same result.
    """

    def __init__(self, table: DataFrame) -> None:
        self._table = table
        self._values = StructType(
            [field for field in table.schema if field.name != "word"]
        )
        self._inline_rows = _collect_if_small(table)
        self._constants: dict[str | None, Column] = {}

    @property
    def is_inline(self) -> bool:
        """Whether the table is inlined, making each lookup a projection."""
        return self._inline_rows is not None

    def translate(
        self, rows: DataFrame, words: Column, name: str, field: str | None = None
    ) -> DataFrame:
        """Add the array column ``name`` with one value per element of ``words``, null if unmatched.

        Each value is the table's ``field`` column, or by default a struct of all non-key columns.
        """
        if not self.is_inline:
            return self._translate_by_join(rows, words, name, field)
        return rows.withColumn(name, self._translate_inline(words, field))

    def matches(
        self, rows: DataFrame, words: Column, name: str, field: str | None = None
    ) -> DataFrame:
        """Like :meth:`translate`, but omit unmatched words."""
        return self.translate(rows, words, name, field).withColumn(
            name, F.array_compact(name)
        )

    def _translate_inline(self, words: Column, field: str | None) -> Column:
        """Look up words in small hash-bucketed maps, because Spark map lookups are linear scans."""
        num_buckets = len(self._inline_rows) // _WORDS_PER_BUCKET + 1
        if field not in self._constants:
            self._constants[field] = self._bucket_maps(num_buckets, field)
        buckets = self._constants[field]
        return F.transform(
            words, lambda word: buckets[F.crc32(word) % num_buckets][word]
        )

    def _bucket_maps(self, count: int, field: str | None) -> Column:
        buckets: list[dict] = [{} for _ in range(count)]
        for word, values in self._inline_rows.items():
            buckets[zlib.crc32(word.encode()) % count][word] = (
                values[field] if field else values
            )
        value_type = self._values[field].dataType if field else self._values
        return F.from_json(
            F.lit(json.dumps(buckets)), ArrayType(MapType(StringType(), value_type))
        )

    def _translate_by_join(
        self, rows: DataFrame, words: Column, name: str, field: str | None
    ) -> DataFrame:
        """Look up each distinct array once with a join. Group size is bounded by array length."""
        value = F.col(field) if field else F.struct(*self._values.names)
        lookup = self._table.select("word", value.alias("value"))
        keyed = rows.withColumn("_words", words).withColumn(
            "_digest", F.unhex(F.sha2(F.to_json("_words"), 256))
        )
        occurrences = (
            keyed.select("_digest", "_words")
            .distinct()
            .select("_digest", F.posexplode("_words").alias("position", "word"))
        )
        ordered_values = F.sort_array(F.collect_list(F.struct("position", "value")))[
            "value"
        ]
        values_by_digest = (
            joins.lookup_join(occurrences, lookup, ["word"], "left")
            .groupBy("_digest")
            .agg(ordered_values.alias(name))
        )
        joined = joins.salted_join(
            keyed.drop("_words"), values_by_digest, ["_digest"], "left"
        )
        return joined.select(*rows.columns, F.coalesce(name, F.array()).alias(name))


def _collect_if_small(table: DataFrame) -> dict[str, dict] | None:
    """Collect the table into a dict keyed by word, or return None if it exceeds the size limit.

    A bounded probe fetches a typical table in full. Otherwise, the size is checked before
    collecting to the driver.
    """
    row_json = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    probe_json = F.when(F.octet_length(row_json) <= _PROBE_ROW_BYTES, row_json)
    json_rows = [text for (text,) in table.select(probe_json).take(_PROBE_ROWS + 1)]
    is_complete = len(json_rows) <= _PROBE_ROWS and None not in json_rows
    size = (
        sum(map(len, json_rows))
        if is_complete
        else table.agg(F.sum(F.octet_length(row_json))).first()[0]
    )
    if size > MAX_INLINE_BYTES:
        return None
    if not is_complete:
        json_rows = [text for (text,) in table.select(row_json).collect()]
    return {
        record.pop("word"): record for record in json.loads(f"[{','.join(json_rows)}]")
    }
