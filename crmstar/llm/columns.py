"""Small Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = "\t\n\x0b\x0c\r"  # besides the space itself


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once per row however often use refers to it.

    A column referred to inside a lambda would otherwise be computed again for
    every array element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order; null has none.

    Splitting at a plain space is several times faster than at a pattern.
    """
    spaced = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(spaced, " ", -1), "")


def with_results(df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """df with the columns in results; input columns of the same name, in any case, give way."""
    taken = {name.lower() for name in results}
    kept = [df[f"`{name}`"] for name in df.columns if name.lower() not in taken]
    return df.select(*kept, *[column.alias(name) for name, column in results.items()])


def free_name(df: DataFrame, name: str) -> str:
    """The name, lengthened until df has no such column, for a helper column beside those of the input."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The documents table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables}/documents.parquet")
