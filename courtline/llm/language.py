"""Language of a text by compression: it belongs to the language whose dictionary
compresses it to the fewest bytes, unless a second language comes too close."""

from __future__ import annotations

import re
from functools import cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
CHUNK = 4096  # a long text is compressed in chunks, so that its own words don't stand in for the dictionary
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_only(text: str | None) -> str:
    """Lower-cased words of letters, separated by single spaces."""
    return NOT_LETTERS.sub(" ", (text or "").lower()).strip()


def learn_dictionaries(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                       order_column: str = "doc_id", sample_texts: int = 400,
                       dictionary_bytes: int = 400_000) -> dict[str, bytes]:
    """A raw-content dictionary for each language in ``labelled``.

    A language is learned from at most ``sample_texts`` of its texts, picked by a
    hash of ``order_column``, and its dictionary holds at most ``dictionary_bytes``.
    Rows without a text or a language are not used; equal texts count once.
    """
    usable = labelled.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull())
    sizes = usable.groupBy(F.col(language_column).alias("language")).agg(F.count("*").alias("n"))
    pick = F.coalesce(F.xxhash64(F.col(order_column).cast("string")), F.lit(0))
    # Half as many again as needed are drawn, then cut to the bound.
    drawn = F.pmod(pick, F.lit(1 << 40)) / float(1 << 40) < 1.5 * sample_texts / F.col("n")
    sample = (usable.join(F.broadcast(sizes), (F.col(language_column) == F.col("language")) & drawn)
              .select("language", pick.alias("pick"), F.col(text_column).alias("text"))
              .withColumn("place", F.row_number().over(Window.partitionBy("language").orderBy("pick", "text")))
              .where(F.col("place") <= sample_texts).select("language", "text"))
    texts: dict[str, set[str]] = {}
    for row in sample.toLocalIterator():
        texts.setdefault(row["language"], set()).add(letters_only(row["text"]))
    # Short texts first, so that a dictionary holds words of many texts.
    return {language: " ".join(sorted(found, key=lambda text: (len(text), text))).encode()[:dictionary_bytes]
            for language, found in sorted(texts.items())}


@cache
def compressors(dictionaries: tuple[tuple[str, bytes], ...], level: int) -> list[tuple[str, zstandard.ZstdCompressor]]:
    made = []
    for language, content in dictionaries:
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=level)
        made.append((language, zstandard.ZstdCompressor(level=level, dict_data=data, write_content_size=False,
                                                        write_checksum=False, write_dict_id=False)))
    return made


def classify(text: str | None, known: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float]:
    """The language with the smallest compressed size, and by which share the next one is larger."""
    content = letters_only(text).encode()
    if not content or not known:
        return UNKNOWN, 0.0
    chunks = [content[at:at + CHUNK] for at in range(0, len(content), CHUNK)]
    sizes = sorted((sum(len(one.compress(chunk)) for chunk in chunks), language) for language, one in known)
    margin = 1.0 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
    return sizes[0][1], margin


def language_of(text: Column, dictionaries: dict[str, bytes], min_margin: float = 0.01, level: int = 6) -> Column:
    """Struct (lang_pred, score, rejected) for a text column.

    ``score`` is the share by which the smallest size is under the second; below
    ``min_margin`` the text is rejected, though its best language is still given. A
    null text or one without letters is ``und`` with score 0, and rejected. Ties go
    to the language first in the alphabet.
    """
    known = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        loaded = compressors(known, level)
        found = pd.DataFrame([classify(text, loaded) for text in texts], columns=["lang_pred", "score"])
        found["rejected"] = (found["lang_pred"] == UNKNOWN) | (found["score"] < min_margin)
        return found

    return predict(text)


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of all, by its id's checksum."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def language_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: predicted language, learned from the documents that are not held out."""
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        language_of(F.col("text"), dictionaries, **options).alias("language"))
            .select("doc_id", "held_out", "language.*"))


def keep_identified(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents whose language is unknown or too close to another."""
    dictionaries = learn_dictionaries(docs.where(~held_out()))
    return docs.where(~language_of(F.col("text"), dictionaries, **options)["rejected"])
