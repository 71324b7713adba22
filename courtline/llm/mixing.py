"""Mix documents towards target shares of tokens for several attributes at once.

A stated share of all tokens is kept. The sampling rates of the attribute
combinations are raked (iterative proportional fitting) until the kept tokens of every
attribute meet their targets; no rate exceeds 1, and where a value is too scarce for
its target, the others make up for it. Combinations and rates stay Spark tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.llm.words import tokens
from courtline.session import run_dir, write_table

OTHER = "(other)"
MISSING = "(missing)"


def text_form(text: Column) -> Column:
    """A coarse topic by the form of a text: tables (many bars), notes (under 300
    characters), lists (lines of under 80 characters on average) or prose."""
    body = F.coalesce(text, F.lit(""))
    length = F.char_length(body)
    number_of = lambda mark: length - F.char_length(F.replace(body, F.lit(mark), F.lit("")))
    return (F.when(50 * number_of("|") > length, "tables").when(length < 300, "notes")
            .when(80 * (number_of("\n") + 1) > length, "lists").otherwise("prose"))


def with_goals(cells: DataFrame, name: str, value: Column, share: Column, total: float) -> DataFrame:
    """``cells`` with ``goal_<name>``: how many of ``total`` tokens to take from all cells with the same ``value``.

    Goals are in proportion to ``share``, an expression over a ``value`` and its
    ``size`` in tokens, but none exceeds the size; the other goals make up for it.
    Cells at rate 0 do not count.
    """
    size = F.sum(F.when(F.col("rate") > 0, F.col("tokens"))).cast("double").alias("size")
    sizes = write_table(cells.groupBy(value.alias("value")).agg(size).where("size > 0").withColumn("share", share),
                        run_dir(cells.sparkSession, "mix-sizes"))
    n_whole, scale = None, 0.0
    while True:  # the scale only rises, so values taken whole stay so
        whole = F.col("share") * scale >= F.col("size")
        found, taken, shares = sizes.agg(F.count_if(whole), F.sum(F.when(whole, F.col("size")).otherwise(0.0)),
                                         F.sum(F.when(~whole, F.col("share")))).first()
        if found == n_whole or not shares:
            break
        n_whole, scale = found, (total - taken) / shares
    goals = sizes.select("value", F.least("size", F.col("share") * scale).alias(f"goal_{name}"))
    return cells.withColumn("value", value).join(goals, "value", "left").drop("value")


def rake(cells: DataFrame, columns: tuple[str, ...], targets: dict[str, dict[str, float]] | None = None,
         kept: float = 0.5, power: float = 0.9, rounds: int = 100, tolerance: float = 1e-3) -> DataFrame:
    """``cells`` (``columns`` and ``tokens``) with ``rate``, the share of each cell's tokens to take.

    About ``kept`` of all tokens are taken, and of these each attribute's values have
    the shares in ``targets``, or by default shares that lift rare values: each
    value's tokens to ``power``, rescaled. Cells without tokens have rate 1, and cells
    of a value without a target rate 0. Rounds end when no rate moves by more than
    ``tolerance``; targets that contradict each other are met as far as they go.
    """
    spark = cells.sparkSession
    value, share, wanted = {}, {}, F.lit(True)
    for name in columns:
        value[name], share[name] = F.col(name), F.pow("size", F.lit(power))
        if targets is not None:
            named = {OTHER: 0.0} | targets[name]
            value[name] = F.when(F.col(name).isin(*named), F.col(name)).otherwise(OTHER)
            share[name] = F.create_map(*[F.lit(part) for pair in named.items() for part in pair])[F.col("value")]
            wanted &= value[name].isin(*[key for key, part in named.items() if part > 0])
    cells = write_table(cells.withColumn("rate", F.when(wanted, F.lit(float(kept))).otherwise(0.0)),
                        run_dir(spark, "mix-cells"))
    every, usable = cells.agg(F.sum("tokens"), F.sum(F.when(F.col("rate") > 0, F.col("tokens")))).first()
    total = min(kept * (every or 0), usable or 0)
    for name in columns:
        cells = with_goals(cells, name, value[name], share[name], total)
    cells = write_table(cells, run_dir(spark, "mix-goals"))
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("rate"))
        for name in columns:
            valued = cells.withColumn("value", value[name])
            lifts = valued.groupBy("value").agg(
                F.try_divide(F.max(f"goal_{name}"), F.sum(F.col("tokens") * F.col("rate"))).alias("lift"))
            lifted = F.least(F.lit(1.0), F.col("rate") * F.coalesce("lift", F.lit(1.0)))
            cells = write_table(valued.join(lifts, "value").withColumn("rate", lifted).drop("value", "lift"),
                                run_dir(spark, "mix-rates"))
        if (cells.agg(F.max(F.abs(F.col("rate") - F.col("before")))).first()[0] or 0) <= tolerance:
            break
    return cells.select(*columns, "tokens", F.when(F.col("tokens") == 0, 1.0).otherwise(F.col("rate")).alias("rate"))


def draw_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None, columns: tuple[str, ...],
                   id_column: str, text_column: str, seed: int, kept: float) -> DataFrame:
    """Structs ``doc`` (the row of ``docs``) and ``mix`` (attributes, tokens, probability, sampled)."""
    attribute = lambda name: F.col(name).cast("string") if name in docs.columns else text_form(F.col(text_column))
    fields = [F.coalesce(attribute(name), F.lit(MISSING)).alias(name) for name in columns]
    size = F.size(tokens(F.col(text_column))).cast("long").alias("tokens")
    cells = docs.select(*fields, size).groupBy(*columns).agg(F.sum("tokens").alias("tokens"))
    rates = rake(cells, columns, targets, kept).drop("tokens")
    # Spark broadcasts the rates where they are few.
    rated = docs.select(F.struct("*").alias("doc"), *fields, size).join(rates, list(columns), "left")
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col("doc")[id_column].cast("string")), F.lit(1 << 30)) / float(1 << 30)
    return rated.select("doc", F.struct(*columns, "tokens", F.col("rate").alias("probability"),
                                        (chance < F.col("rate")).alias("sampled")).alias("mix"))


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None,
                  columns: tuple[str, ...] = ("source", "lang", "topic"), id_column: str = "doc_id",
                  text_column: str = "text", seed: int = 42, only_sampled: bool = False,
                  kept: float = 0.5) -> DataFrame:
    """``docs`` with struct column ``mix``, or only the sampled rows of ``docs`` as they are.

    ``mix`` holds the attributes, tokens, probability and whether the row is sampled.
    ``targets`` gives each attribute's values their shares of all tokens (by default
    tempered ones); values without a target count as ``(other)`` and nulls as
    ``(missing)``. An attribute that ``docs`` has no column for is the text's form.
    About ``kept`` of all tokens are sampled, however rare the scarcest values are;
    values too scarce for their share are taken whole. A draw depends on the seed and the id alone: rows with equal ids
    share it. Combinations without any token are taken whole. An empty table stays
    empty. A column of ``docs`` named ``mix`` is replaced.
    """
    drawn = draw_documents(docs, targets, columns, id_column, text_column, seed, kept)
    if only_sampled:
        return drawn.where("mix.sampled").select("doc.*")
    return drawn.select(*[F.col("doc")[name].alias(name) for name in docs.columns if name != "mix"], "mix")


def mixing_report(docs: DataFrame, **options) -> DataFrame:
    """Per document: attributes, tokens, sampling probability and whether it is in the mix."""
    return mix_documents(docs.select("doc_id", "text", "source", "lang"), **options).select("doc_id", "mix.*")
