"""A skip-chain conditional random field over the words of a document (Sutton and McCallum, 2004).

Chain edges connect adjacent words, and skip edges connect mentions of the same word anywhere in the
document. A name introduced as "Dr. Quill" is therefore also recognized without its title. The graph
has cycles, so labels are inferred by loopy belief propagation.

Words that cannot be entities, such as lowercase words with no candidate mention, are fixed to
"none". They are excluded from the graph and contribute only as features of their neighbors.
"""

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from latecast.llm.components import find_local_roots
from latecast.llm.pii_patterns import Span, find_pattern_spans

LABELS = ("none", "name", "secret", "number")
_NONE, _NAME, _SECRET, _NUMBER = range(len(LABELS))
_UNKNOWN = -1

# Abbreviated honorifics whose trailing period does not end a sentence.
TITLES = ("Dr", "Mme", "Mr", "Mrs", "Ms", "Mx", "Prof", "Sr", "Sra")

_WORDS = re.compile(r"(\w+)")
_SENTENCE_END = re.compile(r"[.!?\n]")
_SKIP_EDGE, _SPACE_EDGE, _JOINER_EDGE = range(3)
_CHAIN_EDGE_KINDS = {" ": _SPACE_EDGE, ") ": _SPACE_EDGE} | dict.fromkeys(
    "-./+'", _JOINER_EDGE
)

# Cap on the combined weight of repeated mentions, so repetition alone cannot outweigh context.
_FULL_MENTIONS = 3
_INFERENCE_ITERATIONS = 5

# A word is evidence of an entity if its unary probability of "none" is below this threshold.
_UNCERTAINTY_THRESHOLD = 0.25

# Rarer features would overfit to the random context of individual examples.
_MIN_FEATURE_COUNT = 6


class TokenGraph(NamedTuple):
    """The candidate tokens of a text, with their edges and any labels fixed by pattern matches."""

    extents: list[tuple[int, int]]
    features: list[tuple[str, ...]]
    settled: list[int]
    edges: list[tuple[int, int, int, float]]


@dataclass(frozen=True)
class SkipChainModel:
    """CRF weights by feature and label (row 0 for unseen features) and by edge kind and label pair."""

    rows: dict[str, int]
    word_weights: np.ndarray
    edge_weights: np.ndarray

    def spans(self, text: str) -> list[Span]:
        """Return pattern spans and the predicted spans outside them, sorted by start offset.

        Messages should propagate evidence, not create it through feedback in a cycle, so labels are
        kept only in connected components where some word has unary evidence of an entity.
        """
        pattern_spans = find_pattern_spans(text)
        graph = _build_graph(text, pattern_spans)
        if _UNKNOWN not in graph.settled:
            return pattern_spans
        feature_ids = np.array(
            [[self.rows.get(name, 0) for name in word] for word in graph.features]
        )
        fixed_labels = np.array(graph.settled)
        edges = np.array(graph.edges).reshape(-1, 4)
        components = find_local_roots(len(feature_ids), *edges[:, :2].T.astype(np.intp))
        has_evidence = (
            _softmax(self._own_scores(feature_ids, fixed_labels))[:, _NONE]
            < _UNCERTAINTY_THRESHOLD
        )
        needs_label = np.isin(components, components[has_evidence]) & (
            fixed_labels == _UNKNOWN
        )
        if not needs_label.any():
            return pattern_spans
        labels = np.where(
            needs_label,
            self.beliefs(feature_ids, fixed_labels, edges)[0].argmax(axis=1),
            _NONE,
        )
        chained_nodes = {dst for _, dst, kind, _ in graph.edges if kind != _SKIP_EDGE}
        predicted_spans = []
        for node in np.flatnonzero(labels):
            start, end = graph.extents[node]
            if node in chained_nodes and labels[node - 1] == labels[node]:
                start = predicted_spans.pop().start
            predicted_spans.append(Span(LABELS[labels[node]], start, end))
        return sorted(pattern_spans + predicted_spans, key=lambda span: span.start)

    def _own_scores(
        self, feature_ids: np.ndarray, fixed_labels: np.ndarray
    ) -> np.ndarray:
        allowed = (fixed_labels[:, None] == _UNKNOWN) | (
            fixed_labels[:, None] == np.arange(len(LABELS))
        )
        return np.where(allowed, self.word_weights[feature_ids].sum(axis=1), -np.inf)

    def beliefs(
        self, feature_ids: np.ndarray, fixed_labels: np.ndarray, edges: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute node and edge marginals with loopy sum-product belief propagation."""
        src, dst, kinds = edges[:, :3].T.astype(np.intp)
        unary_scores = self._own_scores(feature_ids, fixed_labels)
        potentials = np.exp(self.edge_weights)[kinds]
        log_beliefs = unary_scores
        msg_to_src = 0.0
        msg_to_dst = 0.0
        for _ in range(_INFERENCE_ITERATIONS):
            msg_from_src = _softmax(log_beliefs[src] - msg_to_src)
            msg_from_dst = _softmax(log_beliefs[dst] - msg_to_dst)
            msg_to_dst = np.log(np.einsum("ei,eij->ej", msg_from_src, potentials))
            msg_to_src = edges[:, 3:] * np.log(
                np.einsum("ej,eij->ei", msg_from_dst, potentials)
            )
            log_beliefs = unary_scores.copy()
            np.add.at(log_beliefs, src, msg_to_src)
            np.add.at(log_beliefs, dst, msg_to_dst)
        joint = msg_from_src[:, :, None] * potentials * msg_from_dst[:, None, :]
        return _softmax(log_beliefs), joint / joint.sum(axis=(1, 2), keepdims=True)


def fit_skip_chain(
    examples: Sequence[tuple[str, Sequence[Span]]],
    steps: int = 60,
    l2_penalty: float = 0.2,
) -> SkipChainModel:
    """Fit the model to labeled texts using AdaGrad on the L2-regularized log-likelihood."""
    features, fixed_labels, edges, true_labels = [], [], [], []
    for text, spans in examples:
        graph = _build_graph(text, find_pattern_spans(text))
        edges += [
            (a + len(true_labels), b + len(true_labels), *rest)
            for a, b, *rest in graph.edges
        ]
        features += graph.features
        fixed_labels += graph.settled
        for (start, _), label in zip(graph.extents, graph.settled, strict=True):
            kinds = (
                s.kind for s in spans if s.start <= start < s.end and s.kind in LABELS
            )
            true_labels.append(
                LABELS.index(next(kinds, "none")) if label == _UNKNOWN else label
            )
    counts = Counter(name for word in features for name in word)
    frequent_features = (
        name for name, count in counts.items() if count >= _MIN_FEATURE_COUNT
    )
    feature_index = {name: row for row, name in enumerate(frequent_features, 1)}
    n_labels = len(LABELS)
    model = SkipChainModel(
        feature_index,
        np.zeros((len(feature_index) + 1, n_labels)),
        np.zeros((3, n_labels, n_labels)),
    )
    feature_ids = np.array(
        [[feature_index.get(name, 0) for name in word] for word in features]
    )
    fixed_labels = np.array(fixed_labels)
    edges = np.array(edges).reshape(-1, 4)
    targets = np.eye(n_labels)[true_labels]
    src, dst, kinds = edges[:, :3].T.astype(np.intp)
    edge_targets = targets[src, :, None] * targets[dst, None, :]
    parameters = (model.word_weights, model.edge_weights)
    accumulators = [np.ones_like(weights) for weights in parameters]
    for _ in range(steps if true_labels else 0):
        marginals, edge_marginals = model.beliefs(feature_ids, fixed_labels, edges)
        gradients = [-l2_penalty * weights for weights in parameters]
        np.add.at(gradients[0], feature_ids, (targets - marginals)[:, None])
        gradients[0][0] = 0
        np.add.at(gradients[1], kinds, edge_targets - edge_marginals)
        for weights, gradient, accumulator in zip(
            parameters, gradients, accumulators, strict=True
        ):
            accumulator += gradient**2
            weights += gradient / np.sqrt(accumulator)
    return model


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _build_graph(text: str, pattern_spans: Sequence[Span]) -> TokenGraph:
    segments = _WORDS.split(text)
    separators, words = segments[::2], segments[1::2]
    candidates = [
        index
        for index, (separator, word) in enumerate(zip(separators, words, strict=False))
        if not (separator == " " and word.islower() and word.isalpha())
        and _is_entity_candidate(words, separators, index)
    ]
    if not candidates and not pattern_spans:
        return TokenGraph([], [], [], [])
    offsets = list(accumulate(map(len, segments)))
    starts, ends = offsets[:-1:2], offsets[1::2]
    fixed_labels = {}
    for span in pattern_spans:
        at_offset = text.index("@", span.start) if span.kind == "email" else 0
        default_label = _NUMBER if span.kind in ("card", "phone") else _NONE
        for index in range(
            bisect_right(ends, span.start), bisect_left(starts, span.end)
        ):
            is_name = starts[index] < at_offset and words[index].isalpha()
            fixed_labels[index] = _NAME if is_name else default_label
    # Skip edges connect a word's anchor (its first informative mention) to its other mentions.
    anchors = {}
    known_entities = [index for index, label in fixed_labels.items() if label != _NONE]
    for index in known_entities + [
        index for index in candidates if index not in fixed_labels
    ]:
        if len(words[index]) >= 3:
            anchors.setdefault(_similarity_key(words[index]), index)
    mentions = {}
    for index, word in enumerate(words):
        anchor = anchors.get(_similarity_key(word), index)
        if anchor != index and index not in fixed_labels:
            mentions.setdefault(anchor, []).append(index)
    repeated = {index for indices in mentions.values() for index in indices}
    word_indices = sorted({*candidates, *fixed_labels, *repeated})
    nodes = {index: node for node, index in enumerate(word_indices)}
    edges = [
        (
            nodes[anchor],
            nodes[index],
            _SKIP_EDGE,
            min(1.0, _FULL_MENTIONS / len(indices)),
        )
        for anchor, indices in mentions.items()
        for index in indices
    ] + [
        (nodes[prev_index], nodes[index], _CHAIN_EDGE_KINDS[separators[index]], 1.0)
        for prev_index, index in pairwise(word_indices)
        if index == prev_index + 1 and separators[index] in _CHAIN_EDGE_KINDS
        if prev_index not in fixed_labels and index not in fixed_labels
    ]
    vocabulary = {word for index, word in enumerate(words) if index not in fixed_labels}
    return TokenGraph(
        [(starts[index], ends[index]) for index in word_indices],
        [
            _extract_word_features(
                words, separators, index, index in repeated, vocabulary
            )
            for index in word_indices
        ],
        [fixed_labels.get(index, _UNKNOWN) for index in word_indices],
        edges,
    )


def _is_entity_candidate(words: list[str], separators: list[str], index: int) -> bool:
    """Return whether a word has non-letters, is an assigned value, or has capitals mid-sentence."""
    word, separator = words[index], separators[index]
    if not word.isalpha() or "=" in separator or ":" in separator:
        return True
    if index == 0 or word == word.lower():
        return False
    return (
        separator.strip() == ","
        or not _SENTENCE_END.search(separator)
        or words[index - 1] in TITLES
    )


def _similarity_key(word: str) -> str:
    """Return the key for matching mentions: the casefolded word, or a number's last four digits."""
    return word[-4:] if word.isdigit() else word.casefold()


def _word_shape(word: str) -> str:
    if word.isdigit():
        return f"digits{min(len(word), 6)}"
    if word.isalpha() and len(word) < 20:
        return (
            "capitals" if word.isupper() else "title" if word[0].isupper() else "lower"
        )
    return f"code{min(len(word) // 6, 3)}"


def _extract_word_features(
    words: list[str],
    separators: list[str],
    index: int,
    is_repeated: bool,
    vocabulary: set[str],
) -> tuple[str, ...]:
    word = words[index]
    separator = separators[index].strip(" ")[:3]
    prev2_word, prev_word = (
        words[i].lower() if i >= 0 else "" for i in (index - 2, index - 1)
    )
    shape = _word_shape(word)
    base_shape = shape.rstrip("0123456")
    return (
        f"shape {shape}",
        f"repeated {is_repeated} {shape}",
        f"echo {word.lower() == prev_word or [word] == words[index + 1 : index + 2]}",
        f"also lower {word.lower() in vocabulary} {base_shape}",
        f"start {word[:4] if base_shape == 'code' else word.lower()} {shape}",
        f"after {separator} {base_shape}",
        f"before {separators[index + 1].strip(' ')[:1]} {shape}",
        f"previous {prev_word.rpartition('_')[2]} {base_shape}",
        f"previous gap {prev_word.rpartition('_')[2]} {separator[:1]}",
        f"continues {prev2_word} {_word_shape(words[index - 1]) if index and not separator else ''} {base_shape}",
        f"previous two {prev2_word} {prev_word} {base_shape}",
    )
