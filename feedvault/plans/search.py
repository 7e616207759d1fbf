"""Word search over the stored rules text.

The text is HTML: tags separate words, and character references stand for their characters.  A word is
a run of letters, marks and decimal digits in lower case."""

from __future__ import annotations

import html
import re
import uuid
from functools import reduce
from html.entities import html5

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedvault import catalog
from feedvault.plans.store import Store

TAG = r"<[A-Za-z/!][^>]*>"
WORD = r"[\p{L}\p{M}\p{Nd}]+"
REFERENCE = re.compile(r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")
INDEX = "word string, table_name string, key_values array<string>, occurrences bigint"


def _character(reference: re.Match) -> str:
    text = reference[0]
    return html.unescape(text) if text[1] == "#" else html5.get(text[1:], text)


@F.pandas_udf(T.StringType())
def resolved(texts: pd.Series) -> pd.Series:
    """The texts with each character reference that ends in ';' replaced by its characters."""
    return texts.str.replace(REFERENCE, _character, regex=True)


def words_of(*texts: Column) -> Column:
    """All words of some HTML texts in order, repeats included; none run from one text into the next."""
    plain = F.concat_ws(" ", *[F.regexp_replace(t, TAG, " ") for t in texts])
    return F.transform(F.regexp_extract_all(resolved(plain), F.lit(WORD), F.lit(0)), F.lower)


def searched_columns(s: catalog.TableSpec) -> list[str]:
    """Names, and strings without a length limit, which hold the rules text."""
    return [c.name for c in s.columns if c.dtype == "string" and (c.name == "name" or c.max_length is None)]


def found_words(store: Store) -> DataFrame:
    """Every word of every stored row, repeats included: word, table_name and the row's key_values."""
    parts = []
    for s in catalog.SPECS:
        columns = searched_columns(s)
        if columns and s.name in store.paths:
            key = F.array(*[F.col(k).cast("string") for k in s.key])
            parts.append(store.table(s.name).select(F.lit(s.name).alias("table_name"), key.alias("key_values"), words_of(*map(F.col, columns)).alias("words")))
    # for a plain explode, Spark would search each text once more to leave out rows without words
    return reduce(DataFrame.union, parts).select(F.explode_outer("words").alias("word"), "table_name", "key_values").where("word is not null")


def write_search_index(store: Store, root: str) -> DataFrame:
    """Write how often each word stands in each stored row, sorted by word over the files, so that a
    search reads few of them; returns the written index."""
    spark, path, order = store.spark, f"{root}/search/{uuid.uuid4().hex}", ["word", "table_name", "key_values"]
    counted = found_words(store).groupBy(*order).agg(F.count(F.lit(1)).alias("occurrences"))
    counted.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return spark.read.schema(INDEX).parquet(path)


def search(index: DataFrame, text: str) -> DataFrame:
    """Stored rows that hold every word of ``text``, with how often these stand there together."""
    words = index.sparkSession.range(1).select(F.array_distinct(words_of(F.lit(text)))).first()[0]
    rows = index.where(F.col("word").isin(words)).groupBy("table_name", "key_values")
    return rows.agg(F.count(F.lit(1)).alias("_n"), F.sum("occurrences").alias("occurrences")).where(F.col("_n") == len(words)).drop("_n")
