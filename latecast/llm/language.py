"""Two-stage language identification: predict the family, then the language within it.

Features are hashed character n-grams. One-vs-rest linear SVMs select the family. One-vs-one SVMs
then vote on the language within that family, which lets each classifier focus on the few n-grams
that distinguish two closely related languages.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, create_map, lit

from latecast.llm.rows import draw, checkpoint_and_release, unique_column_name
from latecast.operators.frames import create_literal_df

UNDETERMINED = "und"

# ISO 639-1 codes by language family. Any other label is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "finnic": "et fi",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayic": "id ms",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
}

_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_HASH_FACTOR = np.uint32(0x9E3779B1)

# Augment each training text with an excerpt of this length so the model also handles short texts.
_EXCERPT_CHARACTERS = 40
_EPOCHS = 6
_TEXT_BATCH_SIZE = 128

# Scales SVM margins to log odds: a margin of 1 maps to a probability of about 0.95.
_MARGIN_SCALE = 3.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has one row per family, then one per pair."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and its score, P(family) * P(language | family)."""
        indices, values = _extract_ngram_features(text or "")
        if not len(indices) or not self.families:
            return UNDETERMINED, 0.0
        margins = _MARGIN_SCALE * (self.weights[:, indices] @ values).astype(np.float64)
        family_margins, pair_margins = np.split(margins, [len(self.families)])
        family_idx = family_margins.argmax()
        votes = {language: [] for language in self.families[family_idx]}
        for (first, second), margin in zip(self.pairs, pair_margins, strict=True):
            if first in votes:
                votes[first].append(margin)
                votes[second].append(-margin)
        min_margins = {
            language: min(scores, default=np.inf) for language, scores in votes.items()
        }
        best_lang = max(
            votes, key=lambda name: (sum(m > 0 for m in votes[name]), min_margins[name])
        )
        inverse_probs = 1 + np.exp(
            [-family_margins[family_idx], -min_margins[best_lang]]
        )
        return best_lang, float(1 / inverse_probs.prod())


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = 4000,
    min_examples_per_label: int = 20,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageModel:
    """Fit a classifier for every label on a sample of rows with non-null ``lang`` and ``text``.

    The sample is stratified evenly by label and capped at ``max_examples`` rows. The cap is raised
    if needed to allow ``min_examples_per_label``. Each SVM is fitted in its own task.
    """
    valid_rows = labelled.select("lang", "text").dropna()
    counts = dict(valid_rows.groupBy("lang").count().collect())
    sample_size = max(max_examples, min_examples_per_label * len(counts))
    family_by_lang = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    langs_by_family = {}
    for language in sorted(counts):
        langs_by_family.setdefault(family_by_lang.get(language, language), []).append(
            language
        )
    groups = list(langs_by_family.values())
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    weights = np.zeros((len(groups) + len(pairs), 2**_FEATURE_BITS), np.float32)
    svm_labels = [
        {language: language in group for language in counts} for group in groups
    ]
    svm_labels += [{first: True, second: False} for first, second in pairs]
    labels_df = create_literal_df(
        labelled.sparkSession,
        [
            (svm_id, *item)
            for svm_id, labels in enumerate(svm_labels)
            for item in labels.items()
        ],
        {"machine": "int", "lang": "string", "positive": "boolean"},
    )
    if counts:
        examples = _build_training_examples(valid_rows, counts, sample_size).join(
            broadcast(labels_df), "lang"
        )
        fitted = examples.groupBy("machine").applyInArrow(
            _fit_linear_svm, "machine int, w array<float>"
        )
        for svm_id, svm_weights in fitted.collect():
            weights[svm_id] = svm_weights
    return LanguageModel(groups, pairs, weights)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), based only on each document's full text.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model had
    no training data. Ties are broken alphabetically by language.
    """
    temp_col = unique_column_name(documents, "language")
    prediction = col(temp_col)
    outputs = {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    return (
        documents.withColumn(temp_col, _make_language_identifier(model)("text"))
        .withColumns(outputs)
        .drop(temp_col)
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.35
) -> DataFrame:
    """Keep rows whose text contains letters and scores at least ``min_score`` in a known language.

    If the model has no languages it cannot score text, so every row containing a letter is kept.
    """
    if not model.families:
        return documents.filter(col("text").rlike(r"\p{L}"))
    score = _make_language_identifier(model)("text")["score"]
    return documents.filter(score >= max(min_score, np.finfo(float).tiny))


def _make_language_identifier(model: LanguageModel):
    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array([model.identify(text.as_py()) for text in texts], result_type)

    return identify


def _extract_ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the square roots of n-gram frequencies as a sparse unit vector (indices, values)."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    letters = code_points * np.strings.isalpha(code_points.view("U1"))
    hashes = np.zeros(len(letters) + 1, np.uint32)
    buckets = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + letters[offset:]) * _HASH_FACTOR
        # N-grams with no letters hash to zero. The offset distinguishes "a" from " a".
        buckets.append((hashes[hashes != 0] >> (32 - _FEATURE_BITS)) ^ offset)
    counts = np.bincount(np.concatenate(buckets))
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts.sum(), dtype=np.float32)


def _build_training_examples(
    labelled: DataFrame, counts: dict[str, int], max_examples: int
) -> DataFrame:
    """Featurize sampled texts and their excerpts into (lang, ticket, slots, values) rows."""
    quota = max_examples / len(counts)
    fractions = create_map(
        *(lit(x) for lang, n in counts.items() for x in (lang, quota / n))
    )
    sample_key = draw("language", "text") / fractions[col("lang")]
    sampled = (
        labelled.withColumn("ticket", sample_key).filter(col("ticket") < 1).distinct()
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = (
            (batch, i)
            for batch in batches
            for i in range(0, len(batch), _TEXT_BATCH_SIZE)
        )
        for batch in (
            full_batch.slice(i, _TEXT_BATCH_SIZE) for full_batch, i in starts
        ):
            texts = batch["text"].to_pylist()
            excerpts = [text[len(text) // 2 :][:_EXCERPT_CHARACTERS] for text in texts]
            for key_offset, variants in enumerate((texts, excerpts)):
                indices, values = zip(
                    *map(_extract_ngram_features, variants), strict=True
                )
                yield pa.record_batch(
                    {
                        "lang": batch["lang"],
                        "ticket": batch["ticket"].to_numpy() + key_offset,
                        "slots": pa.array(indices, pa.list_(pa.int64())).cast(
                            pa.list_(pa.int16())
                        ),
                        "values": pa.array(values, pa.list_(pa.float32())),
                    }
                )

    schema = "lang string, ticket double, slots array<short>, values array<float>"
    return checkpoint_and_release(
        sampled.orderBy("ticket").limit(max_examples).mapInArrow(featurize, schema)
    )


def _fit_linear_svm(lessons: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    order = pc.sort_indices(
        lessons, [("ticket", "ascending"), ("lang", "ascending")]
    ).to_numpy()
    indices, values = (
        [row.values.to_numpy() for row in lessons[n]] for n in ("slots", "values")
    )
    labels = [1 if positive else -1 for positive in lessons["positive"].to_pylist()]
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    reg_param, rng = 0.5, np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for row in rng.permutation(order):
            margin = labels[row] * float(weights.take(indices[row]) @ values[row])
            delta = max(
                (1 - margin - reg_param * duals[row]) / (1 + reg_param), -duals[row]
            )
            if delta:
                duals[row] += delta
                weights[indices[row]] += labels[row] * delta * values[row]
    return pa.table({"machine": lessons["machine"][:1], "w": [weights]})
