"""Train the PII candidate classifier and apply it to text as a single column expression."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, desc, expr

from scenecat.functions.evaluation import let
from scenecat.llm.pii.boosting import BoostedTrees, Examples
from scenecat.llm.pii.patterns import FEATURES, KINDS, candidates, strict_spans
from scenecat.llm.pii.spans import group_overlapping_spans, mask_spans

# Annotated texts are hashed into this many folds, one of which is held out for calibration.
_CALIBRATION_FOLDS = 3

# An unlabelled candidate is treated as a negative unless its probability exceeds this value.
_HIGH_CONFIDENCE_THRESHOLD = 0.8

_FULL_TEXT_SPAN = "named_struct('start', 0, 'stop', length(text))"


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated tree ensemble with a redaction probability threshold for each PII kind."""

    trees: BoostedTrees
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls,
        annotated_df: DataFrame,
        precision: float = 0.98,
        max_vectors: int = 200_000,
    ) -> "PiiDetector":
        """Train on rows of ``text`` and ground-truth ``spans`` (start, stop, kind).

        Spark generates candidates, labels them using those spans and the strict rules, and counts
        identical feature vectors. The trees are fitted on the ``max_vectors`` most frequent ones.

        An optional ``reviewed`` column (start, stop) marks the fully annotated range. Unmatched
        candidates outside it are unlabelled and are excluded from an initial fit. Those that the
        initial model does not confidently score as PII are added to a second fit as negatives.

        Each kind uses the lowest threshold of at least 0.5 that reaches ``precision`` on held-out
        texts. If none does, only the strict rules apply to that kind. Null texts are ignored, and
        null spans are treated as empty.
        """
        is_outside = (
            "candidate.stop <= reviewed.start OR reviewed.stop <= candidate.start"
        )
        candidates_df = annotated_df.selectExpr(
            f"pmod(xxhash64(text), {_CALIBRATION_FOLDS}) = 0 AS held_back",
            "spans",
            (
                "reviewed"
                if "reviewed" in annotated_df.columns
                else f"{_FULL_TEXT_SPAN} AS reviewed"
            ),
            f"{let('body', 'text', strict_spans('body'))} AS strict",
            f"explode({let('body', 'text', candidates('body'))}) AS candidate",
        )
        is_match = "(s.start, s.stop, s.kind) = (candidate.start, candidate.stop, candidate.kind)"
        is_pii = f"exists(spans, s -> {is_match}) OR exists(strict, s -> {is_match})"
        counts_df = candidates_df.groupBy(
            "held_back", "candidate.kind", "candidate.features"
        ).agg(
            count("*").alias("seen"),
            count_if(expr(is_pii)).alias("true"),
            count_if(expr(f"({is_outside}) AND ({is_pii}) IS NOT TRUE")).alias(
                "unlabelled"
            ),
        )
        rows = (
            counts_df.orderBy(desc("seen"), "features", "held_back")
            .limit(max_vectors)
            .collect()
        )

        def to_array(name: str, dtype: type) -> np.ndarray:
            return np.array([row[name] for row in rows], dtype)

        features = to_array("features", int).reshape(-1, len(FEATURES))
        examples = Examples(features, to_array("seen", int), to_array("true", int))
        held_out = to_array("held_back", bool)
        kinds = to_array("kind", str)

        def fit_trees(dataset: Examples) -> BoostedTrees:
            return BoostedTrees.fit(dataset.where(~held_out), dataset.where(held_out))

        if (unlabelled := to_array("unlabelled", int)).any():
            initial_trees = fit_trees(
                examples._replace(counts=examples.counts - unlabelled)
            )
            is_likely_pii = (
                initial_trees.probabilities(features) > _HIGH_CONFIDENCE_THRESHOLD
            )
            examples = examples._replace(
                counts=examples.counts - unlabelled * is_likely_pii
            )
        trees = fit_trees(examples)
        thresholds = {
            kind: _select_threshold(
                trees, examples.where(held_out & (kinds == kind)), precision
            )
            for kind in KINDS
        }
        return cls(trees, thresholds)

    def spans(self, text_col: str = "text") -> Column:
        """Return the PII spans found in the full text of ``text_col``, ordered by position.

        Each span has ``start`` and ``stop`` (code point offsets, stop exclusive), ``kind``,
        ``strict`` and ``probability``. Strict spans are always kept. An accepted candidate is
        dropped if it overlaps a strict span, a longer candidate, or an equally long candidate with
        a higher probability. Null text yields no spans. Each row is scored independently, and
        other columns do not affect the result.
        """
        fields = "'start', span.start, 'stop', span.stop, 'kind', span.kind"
        strict = f"""transform({strict_spans("body")},
            span -> named_struct({fields}, 'strict', true, 'probability', 1D))"""
        scored = f"""transform({candidates("body")}, span -> named_struct({fields}, 'strict', false,
            'probability', {let("x", "span.features", self.trees.sql("x"))}))"""
        thresholds = ", ".join(
            f"'{kind}', {value}D" for kind, value in self.thresholds.items()
        )
        accepted = (
            f"filter({scored}, span -> span.probability > map({thresholds})[span.kind])"
        )

        rank = "array(double({0}.strict), {0}.stop - {0}.start, {0}.probability, -{0}.start)"
        is_outranked = f"""exists(group, rival -> rival.start < span.stop AND span.start < rival.stop
            AND {rank.format("rival")} > {rank.format("span")})"""
        selected = f"""flatten(transform({group_overlapping_spans(f"concat({strict}, {accepted})")},
            group -> filter(array_distinct(group), span -> span.strict OR NOT {is_outranked})))"""
        return expr(let("body", f"coalesce(string(`{text_col}`), '')", selected))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace PII in ``text`` with placeholders such as ``[EMAIL]`` and add ``spans``.

        Null text stays null. An existing ``spans`` column is overwritten, and other columns pass
        through. Empty input produces empty output.
        """
        spans_df = docs.withColumn("spans", self.spans())
        return spans_df.withColumn("text", expr(mask_spans("text", "spans")))


def _select_threshold(
    trees: BoostedTrees, examples: Examples, precision: float
) -> float:
    probs = trees.probabilities(examples.features)
    for threshold in np.arange(50, 100) / 100:
        accepted = examples.where(probs > threshold)
        if accepted.positives.sum() >= max(precision * accepted.counts.sum(), 1):
            return float(threshold)
    return 1.0
