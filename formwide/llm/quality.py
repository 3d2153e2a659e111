"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels exist only at the document level. The model encodes every passage, learns attention weights from those labels,
and scores the attention-pooled encoding, so a low-quality passage need not be averaged out in a long text.
Passage features cover character classes, word lengths and repetition, which suits any whitespace-delimited language.
"""

import itertools
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwide.llm.attention import AttentionModel, Bags
from formwide.llm.documents import document_key, text_bytes
from formwide.llm.words import (
    TokenizedTexts,
    mix64,
    factorize,
    counts_to_offsets,
    iter_sub_batches,
    unfold,
)
from formwide.scale.small import isin_integers

PASSAGE_WORDS = 64

# Passage features include the fraction of bytes in each class. Unlisted bytes form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"'\"()-",
    b"|/\\_",
    b"#$%&*",
    b"+<=>@[]^`{}~",
)
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, start=1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 64 * 1024 * 1024,
    seed: int = 0,
) -> AttentionModel | None:
    """Fit a quality model on ``labels``, which has ``doc_id`` and ``label`` (1 for good, 0 for bad).

    Training uses a hash-based sample of at most ``max_documents`` labelled documents, totalling at most
    ``max_bytes`` of text. Null labels and texts without words are ignored, and multiple labels for the same id
    are averaged. Returns ``None`` if no training data remains.
    """
    targets = (
        labels.groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("double")).alias("label"))
        .dropna()
    )
    texts = docs.select(
        "doc_id", document_key()["digest"].alias("digest"), text_bytes().alias("data")
    )
    sizes = texts.select("doc_id", "digest", F.length("data").alias("size")).where(
        F.col("size") <= max_bytes
    )
    sampled_rows = (
        sizes.join(targets, "doc_id")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "digest"))
        .take(max_documents)
    )
    cumulative_bytes = itertools.accumulate(row["size"] for row in sampled_rows)
    label_by_digest = {
        row["digest"]: row["label"]
        for row, total in zip(sampled_rows, cumulative_bytes)
        if total <= max_bytes
    }

    @F.arrow_udf("array<array<float>>")
    def featurize(data: pa.Array) -> pa.Array:
        extracted = [
            _extract_passage_features(data[sub_batch])
            for sub_batch in iter_sub_batches(data)
        ]
        features, passage_counts = (np.concatenate(parts) for parts in zip(*extracted))
        vectors = pa.FixedSizeListArray.from_arrays(
            features.ravel(), features.shape[1]
        ).cast(pa.list_(pa.float32()))
        return pa.ListArray.from_arrays(
            pa.array(counts_to_offsets(passage_counts), pa.int32()), vectors
        )

    sample = texts.where(isin_integers("digest", label_by_digest)).select(
        "digest", featurize("data").alias("passages")
    )
    bags = (
        sample.dropDuplicates(["digest"])
        .where(F.size("passages") > 0)
        .toArrow()
        .sort_by("digest")
    )
    if not bags.num_rows:
        return None
    passages = bags["passages"].combine_chunks()
    features = (
        passages.flatten().flatten().to_numpy().reshape(len(passages.flatten()), -1)
    )
    bag_labels = np.array(
        [label_by_digest[digest] for digest in bags["digest"].to_pylist()]
    )
    return AttentionModel.fit(
        Bags(features, passages.value_lengths().to_numpy()), bag_labels, seed
    )


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Add ``quality_score``, the predicted probability of label 1, based on all passages of the text and nothing else.

    Texts without words score 0. If ``model`` is ``None``, all other texts score 1.
    """

    def compute_scores(texts: pa.Array) -> np.ndarray:
        features, passage_counts = _extract_passage_features(texts)
        scores = (passage_counts > 0).astype(float)
        if model is not None and len(features):
            scores[passage_counts > 0] = model.evaluate(
                Bags(features, passage_counts[passage_counts > 0])
            ).scores
        return scores

    @F.arrow_udf("double")
    def score(data: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    compute_scores(data[sub_batch])
                    for sub_batch in iter_sub_batches(data)
                ]
            )
        )

    return docs.withColumn("quality_score", score(text_bytes()))


def _extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of all passages and the passage count per text. Each text is split evenly into passages."""
    words = TokenizedTexts.of(texts)
    n_words = words.counts()
    passage_counts = -(-n_words // PASSAGE_WORDS)
    text_idx, position = unfold(n_words)
    passage_idx = (
        counts_to_offsets(passage_counts)[text_idx]
        + position * passage_counts[text_idx] // n_words[text_idx]
    )
    passage_sizes = np.bincount(passage_idx)

    hashes = words.hashes()
    lengths = words.ends - words.starts
    prev_hashes = np.where(position > 0, np.roll(hashes, 1), np.uint64(0))
    word_features = (
        np.log(lengths),
        lengths <= 3,
        lengths > 15,
        hashes == prev_hashes,
        _is_duplicate_in_scope(hashes, passage_idx),
        _is_duplicate_in_scope(hashes + mix64(prev_hashes), text_idx),
    )
    means = [
        np.bincount(passage_idx, feature) / passage_sizes for feature in word_features
    ]
    fractions = _byte_class_fractions(
        words, passage_idx, is_last=position == n_words[text_idx] - 1
    )
    return (
        np.column_stack(
            [np.sqrt(fractions), passage_sizes / PASSAGE_WORDS, *means]
        ).astype(np.float32),
        passage_counts,
    )


def _is_duplicate_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same scope."""
    _, codes = factorize(hashes + mix64(scope_ids.astype(np.uint64)))
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _byte_class_fractions(
    words: TokenizedTexts, passage_idx: np.ndarray, is_last: np.ndarray
) -> np.ndarray:
    """Return each passage's byte class fractions, counting its words and the whitespace up to the text's next word."""
    n_classes = len(_BYTE_CLASSES) + 1
    n_passages = passage_idx.max(initial=-1) + 1
    ends = np.where(is_last, words.ends, np.roll(words.starts, -1))
    # Byte runs alternate between bytes outside any passage (counted in an extra row that is dropped) and a word's bytes.
    run_lengths = np.diff(np.column_stack([words.starts, ends]).ravel(), prepend=0)
    run_rows = np.column_stack(
        [np.full_like(passage_idx, n_passages), passage_idx]
    ).ravel()
    bin_ids = np.repeat(run_rows * n_classes, run_lengths)
    bin_ids += _CLASS_OF_BYTE[np.frombuffer(words.data, np.uint8, len(bin_ids))]
    class_counts = np.bincount(bin_ids, minlength=(n_passages + 1) * n_classes).reshape(
        -1, n_classes
    )[:-1]
    return class_counts / class_counts.sum(axis=1, keepdims=True)
