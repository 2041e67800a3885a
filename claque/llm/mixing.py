"""Mix sources to target weights by sampling each document an integer number of times.

A source with a sampling rate of 1.3 includes every document once, and a second time with
probability 0.3. Independent draws would miss the target through sampling variance. Pivotal sampling
(Deville and Tillé, 1998) instead randomly transfers probability between two undecided documents
until one reaches 0 or 1, preserving each one's expectation and their expected word count. Documents
are grouped into the leaves of a tree, and each node passes its undecided document to its parent.
Only the last document of each source is rounded on its own, so a source misses its target by at
most half a document.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claque.llm.tasks import repartition_if_small, iter_rows
from claque.llm.words import word_count
from claque.operators.columns import (
    column_named,
    alias_columns,
    union_all,
    unique_column_name,
)
from claque.operators.ordering import with_row_numbers
from claque.operators.skew import join_lookup
from claque.plans.tasks import Columns, map_partitions
from claque.plans.workspace import keeps_only_its_result, save


@dataclass(frozen=True)
class MixConfig:
    """Settings for mixing sources by weight.

    The word budget is ``budget`` times the total word count. It is split across sources by weight,
    with at most ``most_copies`` copies of each document. Budget that a source cannot fill is
    redistributed to the others.

    ``weights`` is either a mapping from source to weight, with 0 for missing sources, or a sequence
    cycled over the sources in code point order, nulls last. Each node of the sampling tree holds
    about ``fan_in`` documents. The mix is deterministic for given settings, regardless of row order
    or partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    most_copies: int = 3
    seed: int = 0
    fan_in: int = 1024

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not values
            or min(self.budget, *values) < 0
            or self.most_copies < 1
            or self.fan_in < 2
        ):
            raise ValueError(f"Invalid settings: {self}")

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return the number of ``copies`` to sample of each row, by ``doc_id`` and ``source``.

        ``size``, ``source_size``, the per-source ``target`` and ``taken`` are word counts.

        Null is treated as a source of its own. Null or empty texts have size 0 and are never
        sampled. Rows with the same ID, source and text are rounded together, as one document of
        their combined size.
        """
        units_df = self._rounded(docs).withColumn(
            "row", F.explode(F.sequence(F.lit(1), "rows"))
        )
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        return units_df.select(
            "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the input rows, each repeated the number of times given by ``plan``."""
        unit_col = unique_column_name("unit", docs)
        copies_col = unique_column_name("copies", docs)
        sampled_df = (
            self._rounded(docs)
            .filter("copies > 0")
            .select("unit", "copies")
            .toDF(unit_col, copies_col)
        )
        repeated_df = docs.withColumn(unit_col, _document_fingerprint()).join(
            sampled_df, unit_col
        )
        repeated_df = repeated_df.withColumn(
            copies_col, F.explode(F.sequence(F.lit(1), copies_col))
        )
        return repeated_df.select(*map(column_named, docs.columns))

    @keeps_only_its_result
    def _rounded(self, docs: DataFrame) -> DataFrame:
        texts_df = repartition_if_small(docs).select(
            "doc_id", F.col("source").cast("string"), "text"
        )
        word_counts_df = texts_df.select(
            "doc_id",
            "source",
            *alias_columns(
                unit=_document_fingerprint(), size=word_count(F.col("text"))
            ),
        )
        units_df = word_counts_df.groupBy(*word_counts_df.columns).agg(
            F.count("*").alias("rows")
        )
        units_df = save(
            units_df.withColumn("origin", F.to_json(F.array("source")))
        ).rows
        targets = save(self._targets(units_df), largest=F.zeroifnull(F.max("units")))
        units_df = join_lookup(units_df, targets.rows, "origin")
        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0)
        undecided_df = units_df.select(
            *("origin", "unit", "units"),
            *alias_columns(
                words=F.col("size") * F.col("rows"), chance=rate - F.floor(rate)
            ),
        ).filter("chance > 0")
        rounded_up_df = self._raised(
            undecided_df, targets.figures["largest"]
        ).withColumn("extra", F.lit(1))
        copies = F.floor(rate) + F.zeroifnull("extra")
        return units_df.join(rounded_up_df, "unit", "left").withColumn(
            "copies", copies.cast("int")
        )

    def _targets(self, units_df: DataFrame) -> DataFrame:
        """Compute the number of ``units``, ``source_size`` and ``target`` for each ``origin``.

        Uses water-filling: raises the words per unit of weight until no more sources hit their cap.
        """
        totals = alias_columns(
            units=F.count("*"), source_size=F.sum(F.col("size") * F.col("rows"))
        )
        weighted_df = self._with_weights(
            units_df.groupBy("origin", "source").agg(*totals)
        )
        sources = save(weighted_df, words=F.zeroifnull(F.sum("source_size")))
        max_words = F.col("source_size") * self.most_copies
        weight = F.col("weight")
        words_per_weight = 0.0
        while True:
            is_capped = max_words <= weight * words_per_weight
            sums = F.sum(F.when(is_capped, max_words)), F.sum(
                F.when(~is_capped, weight)
            )
            capped_words, uncapped_weight = sources.rows.agg(*sums).first()
            remaining_budget = self.budget * sources.figures["words"] - (
                capped_words or 0
            )
            if (
                not uncapped_weight
                or remaining_budget / float(uncapped_weight) <= words_per_weight
            ):
                break
            words_per_weight = remaining_budget / float(uncapped_weight)
        target = F.least(max_words.cast("double"), weight * words_per_weight).alias(
            "target"
        )
        return sources.rows.select("origin", "units", "source_size", target)

    def _with_weights(self, sources_df: DataFrame) -> DataFrame:
        """Add a ``weight`` column, as a decimal so that sums do not depend on row order."""
        if isinstance(self.weights, Mapping):
            is_source = F.col("source").eqNullSafe
            weight_cases = (
                F.when(is_source(name), value) for name, value in self.weights.items()
            )
            weight = F.coalesce(*weight_cases, F.lit(0))
        else:
            sources_df = with_row_numbers(
                sources_df, [F.asc_nulls_last("source")], "place"
            )
            weight_index = ((F.col("place") - 1) % len(self.weights)).cast("int")
            weight = F.lit(list(map(float, self.weights)))[weight_index]
        return sources_df.withColumn("weight", weight.cast("decimal(27, 15)"))

    def _raised(self, undecided_df: DataFrame, max_units: int) -> DataFrame:
        """Return each ``unit`` whose ``chance`` is rounded up to an extra copy.

        ``max_units`` is an upper bound on the number of units per source.
        """
        selected_dfs = []
        for level in count(1):
            num_nodes = F.ceil(F.col("units") / self.fan_in**level)
            unit_hash = F.xxhash64(F.lit(self.seed), F.lit(level), "unit")
            random_draw = F.shiftrightunsigned(F.xxhash64(unit_hash), 11) / 2**53
            candidates_df = undecided_df.select(
                "origin",
                F.pmod(unit_hash, num_nodes).alias("node"),
                *("units", "unit", "words", "chance"),
                random_draw.alias("luck"),
            )
            # Process long documents first, while many others remain to offset their rounding.
            sorted_df = candidates_df.repartition(
                "origin", "node"
            ).sortWithinPartitions("origin", "node", F.desc("words"), "unit")
            schema = "origin string, units long, unit binary, words long, chance double"
            outcomes_df = save(
                map_partitions(sorted_df, _sample_within_nodes, schema)
            ).rows
            if self.fan_in**level >= max_units:
                return union_all(
                    [*selected_dfs, outcomes_df.filter("chance >= 0.5")]
                ).select("unit")
            selected_dfs.append(outcomes_df.filter("chance >= 1"))
            undecided_df = outcomes_df.filter("chance < 1")


@dataclass(slots=True)
class SampleCandidate:
    """A document and its probability of getting an extra copy."""

    unit: bytes
    words: int
    chance: float


def apply_pivotal_step(
    first: SampleCandidate, second: SampleCandidate, random_draw: float
) -> tuple[SampleCandidate, SampleCandidate]:
    """Transfer expected words between two candidates until one has probability 0 or 1.

    Returns both candidates, the decided one first. ``random_draw`` is uniform on [0, 1) and picks
    the direction of the transfer so that each candidate's expectation is preserved.
    """

    def max_transfer(donor: SampleCandidate, recipient: SampleCandidate) -> float:
        return min(donor.chance * donor.words, (1 - recipient.chance) * recipient.words)

    gain = max_transfer(second, first)
    loss = max_transfer(first, second)
    donor, recipient = (
        (second, first) if random_draw * (gain + loss) < loss else (first, second)
    )
    expected_words = donor.chance * donor.words + recipient.chance * recipient.words
    if expected_words >= recipient.words:
        recipient.chance, donor.chance = (
            1.0,
            (expected_words - recipient.words) / donor.words,
        )
        return recipient, donor
    recipient.chance, donor.chance = expected_words / recipient.words, 0.0
    return donor, recipient


def _sample_within_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Run pivotal sampling per node, returning its selected candidates and the undecided one."""

    def iter_outcomes() -> Iterator[tuple[str, int, SampleCandidate]]:
        for (origin, _, num_units), node_rows in groupby(
            iter_rows(batches), itemgetter(0, 1, 2)
        ):
            undecided = SampleCandidate(*next(node_rows)[3:6])
            for *_, unit, words, probability, random_draw in node_rows:
                decided, undecided = apply_pivotal_step(
                    undecided, SampleCandidate(unit, words, probability), random_draw
                )
                yield origin, num_units, decided
            yield origin, num_units, undecided

    rows = (
        (*source_fields, doc.unit, doc.words, doc.chance)
        for *source_fields, doc in iter_outcomes()
        if doc.chance
    )
    return (list(zip(*chunk)) for chunk in batched(rows, 8192))


def _document_fingerprint() -> Column:
    fields = F.struct("doc_id", F.col("source").cast("string"), F.xxhash64("text"))
    return F.unhex(
        F.md5(F.to_json(fields.cast("struct<id: string, source: string, text: long>")))
    )
