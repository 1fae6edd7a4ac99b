"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.tables import make_df

# Names that the operators use for intermediate and output columns.
COLLIDING_COLUMN_NAMES = (
    "count n label digest value runs _runs score kept held_out host paths key word part slice "
    "weight metadata message item_id lines position"
).split()


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a repartitioned (doc_id, text) DataFrame with extra columns to test name collisions."""
    return with_colliding_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(num_partitions)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add any missing `COLLIDING_COLUMN_NAMES` columns, plus a column with a dot in its name."""
    names = [
        name for name in [*COLLIDING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random words. Different seeds are unlikely to share word n-grams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 6)))
        for _ in range(num_words)
    ]
