"""Count tokens of the sections of a document from one encoding of the whole text.

Encoding sections apart would give other tokens at their edges. Here the whole text
is encoded once; each token's characters are then joined to the sections they fall
in, and a token that crosses a boundary goes to the section of its first character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.encoder import default_tokenizer, in_parts, utf8, word_encoder

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def token_starts(texts: list[bytes], tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The first character of every token, counted over all texts in a row, and the characters of each text."""
    encoder = word_encoder(tokenizer_file, with_places=True)
    take, lengths, _ = encoder.look_up(texts)
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # number of the character each byte belongs to
    space = SPACES[data]
    word_starts = character[~space & np.concatenate([[True], space[:-1]])]
    ends = np.cumsum([len(text) + 1 for text in texts])
    characters = np.diff(character[ends - 1], prepend=-1) - 1
    return np.repeat(word_starts, lengths) + encoder.begins[take], characters


def line_sections(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """How many lines each text has, and the character at which each line begins."""
    breaks = [np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1 for text in texts]
    starts = [np.append(0, np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)[ends - 1]) if len(ends) else [0]
              for text, ends in zip(texts, breaks)]
    return np.array([len(ends) + 1 for ends in breaks]), np.concatenate(starts).astype(np.int64)


def count_section_tokens(docs: DataFrame, sections: Column | None = None, id_column: str = "doc_id",
                         text_column: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """One row per section: the document's id, ``section`` (from 0), ``start``, ``end`` and ``n_tokens``.

    ``sections`` is an array column with the character at which each section begins,
    in ascending order; by default every line is one. A section ends where the next
    begins, the last with the text. Tokens before the first section belong to none.
    Null texts count as empty: their sections have no tokens. A null or empty array
    gives no rows. Repeated rows and ids keep their own results.
    """
    file = tokenizer_file or default_tokenizer()
    text = F.coalesce(F.col(text_column), F.lit(""))
    named = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    if sections is not None:
        starts = docs.select(F.col(id_column).alias("id"), text.alias("text"), sections.cast("array<bigint>").alias("starts"))
        named = starts.where(F.size("starts") > 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, "text"):
            texts = utf8(batch.column("text"))
            tokens, characters = token_starts(texts, file)
            if "starts" in batch.schema.names:
                given = batch.column("starts")
                n_sections, starts = np.diff(given.offsets.to_numpy()), given.flatten().to_numpy()
            else:
                n_sections, starts = line_sections(texts)
            row = np.repeat(np.arange(len(batch)), n_sections)
            before = np.cumsum(characters + 1) - characters - 1  # characters of the texts before, one between each
            last = np.append(row[1:] != row[:-1], True)[:len(row)]
            ends = np.where(last, characters[row], np.append(starts[1:], 0)[:len(row)])
            # The sections are sorted over all texts, as are the tokens: each takes a stretch of them.
            counts = np.searchsorted(tokens, before[row] + ends) - np.searchsorted(tokens, before[row] + starts)
            number = np.arange(len(row)) - np.repeat(np.cumsum(n_sections) - n_sections, n_sections)
            yield pa.record_batch([batch.column("id").take(pa.array(row)), *map(pa.array, (number, starts, ends, counts))],
                                  ["id", "section", "start", "end", "n_tokens"])

    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(
        count, f"id {kind}, section bigint, start bigint, end bigint, n_tokens bigint").withColumnRenamed("id", id_column)
