"""Small test corpora. All languages and texts are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberline.llm.tables import SCHEMAS

SYLLABLES = {
    "xa": "ka lo mi tu ren sha po vi nek dor".split(),
    "xb": "ü sch tz ei ber ung pf ach keit ö".split(),
    "xc": "é eau oi ment que è ç aux ier ê".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc_key kept repeats leak match cell plan order copy size count score fingerprint start host"
    " wrappers tokens rank ranges entry chosen toxic lot"
).split()


def prose(rng: Random, num_words: int, lang: str = "xa") -> str:
    """Generate random words of one to four syllables. Short words repeat most often."""
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from `rows` and `schema`, adding a column for each conflicting name."""
    struct_type = StructType.fromDDL(schema)
    structs = pa.array(list(rows), pa.struct(to_arrow_schema(struct_type)))
    df = spark.createDataFrame(pa.Table.from_struct_array(structs), struct_type)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns(extra_columns).coalesce(2)


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from tuples of id and text, optionally followed by language and source."""

    def build_row(
        doc_id: int, text: str, lang: str = "xa", source: str = "web"
    ) -> tuple:
        return doc_id, text, lang, source, None if text is None else len(text)

    return table(spark, SCHEMAS["documents"], (build_row(*row) for row in rows))


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls, texts without words, a very long text, and duplicate rows and ids."""
    rng = Random(99)
    duplicate_row = (906, prose(rng, 70))
    return [
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "12 34 !?"),
        (904, prose(rng, 60_000)),
        (905, prose(rng, 70), None, None),
        duplicate_row,
        duplicate_row,
        (907, prose(rng, 70)),
        (907, prose(rng, 70)),
        (None, prose(rng, 70)),
        (None, None, None, None),
    ]


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
