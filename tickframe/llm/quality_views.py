"""Feature extraction for the quality classifier: content, page metadata and toxicity views."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.arrays import (
    mark_run_starts,
    to_list_array,
    mix64,
    numbers,
    iter_text_chunks,
    concat_ranges,
    to_struct_array,
)
from tickframe.llm.texts import NOT_ALPHANUMERIC, PhraseHasher, Texts, Words

# Byte classes for frequency features; unlisted bytes fall into an extra catch-all class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    ".",
    ",",
    "!?",
    "#*$%&",
    "|<>",
)
_STEM_BYTES = 4
_SOURCE_SLOTS, _LANGUAGE_SLOTS = 32, 8
_LINE_BYTES = (40, 160, 640, 1280)

FEATURE_DIMENSIONS = {
    "content": 1 + 2 * (len(_BYTE_CLASSES) + 6),
    "page": 1 + 3 + 2 * len(_LINE_BYTES) + _SOURCE_SLOTS + _LANGUAGE_SLOTS,
    "offence": 3,
}


def _extract_terms(words: Words, hashes: np.ndarray) -> list[np.ndarray]:
    """Return two arrays of term ids: the full-word hashes and the stems (fixed-length prefixes)."""
    return [hashes.view(np.int64), words.heads(_STEM_BYTES).view(np.int64)]


def _count_distinct_per_text(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> np.ndarray:
    keys = np.sort((text_indices << 40) | (hashes >> np.uint64(24)).view(np.int64))
    return np.bincount(keys[mark_run_starts(keys)] >> 40, minlength=n_texts)


def _content_features(texts: Texts, words: Words, hashes: np.ndarray) -> np.ndarray:
    """Compute ratios of byte classes, short and long words, and repeated words and trigrams, plus their square roots."""
    n_texts = len(texts.lengths)
    text_indices = words.text_numbers()
    n_classes = len(_BYTE_CLASSES) + 1
    class_by_byte = {
        ord(char): class_id
        for class_id, chars in enumerate(_BYTE_CLASSES, 1)
        for char in chars
    }
    class_ids = np.frombuffer(
        texts.raw.translate(bytes(class_by_byte.get(code, 0) for code in range(256))),
        np.uint8,
    )
    flat_indices = (
        np.repeat(np.arange(n_texts) * n_classes, texts.lengths + 1)
        + class_ids[: texts.bounds[-1]]
    )
    class_counts = np.bincount(flat_indices, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    trigram_counts = np.maximum(words.counts - 2, 0)
    trigram_starts = concat_ranges(words.bounds[:-1], trigram_counts)
    word_lengths = words.ends - words.starts
    word_stats = [
        np.bincount(text_indices, word_lengths <= 3, n_texts),
        np.bincount(text_indices, word_lengths > 15, n_texts),
        np.bincount(text_indices, ~mark_run_starts(hashes, text_indices), n_texts),
        words.counts - _count_distinct_per_text(hashes, text_indices, n_texts),
        trigram_counts
        - _count_distinct_per_text(
            PhraseHasher(hashes).hashes(trigram_starts, 3),
            text_indices[trigram_starts],
            n_texts,
        ),
    ]
    # Smooth the denominators so that very short texts do not produce extreme ratios.
    ratios = np.vstack(
        [
            class_counts.T / (texts.lengths + 20),
            np.array(word_stats) / (words.counts + 4),
        ]
    ).T
    return np.hstack([ratios, np.sqrt(ratios)])


def _page_features(
    texts: Texts, source: np.ndarray, language: np.ndarray, declared_chars: np.ndarray
) -> np.ndarray:
    """Compute size, layout and one-hot source and language features, independent of the page's wording."""
    n_texts = len(texts.lengths)
    line_ends = np.flatnonzero(
        np.frombuffer(texts.raw, np.uint8, texts.bounds[-1]) == ord("\n")
    )
    text_indices = np.searchsorted(texts.bounds, line_ends, "right") - 1
    line_bytes = np.diff(line_ends, prepend=-1)
    line_counts = np.bincount(text_indices, minlength=n_texts)
    sizes = (
        np.log1p(
            [np.maximum(declared_chars, 0), line_counts, texts.lengths / line_counts]
        )
        / 10
    )
    long_line_masks = [line_bytes > limit for limit in _LINE_BYTES]
    layout = [
        np.bincount(text_indices, mask, n_texts) / line_counts
        for mask in long_line_masks
    ]
    layout += [
        np.bincount(text_indices, mask * line_bytes, n_texts) / (texts.lengths + 1)
        for mask in long_line_masks
    ]
    return np.column_stack(
        [
            *sizes,
            *layout,
            np.eye(_SOURCE_SLOTS)[source],
            np.eye(_LANGUAGE_SLOTS)[language],
        ]
    )


def _toxicity_features(
    words: Words, hashes: np.ndarray, lexicon: np.ndarray
) -> np.ndarray:
    """Compute count and density features for the words that match the lexicon."""
    in_lexicon = pc.or_(
        *(pc.is_in(terms, pa.array(lexicon)) for terms in _extract_terms(words, hashes))
    )
    hits = np.bincount(
        words.text_numbers(),
        in_lexicon.to_numpy(zero_copy_only=False),
        len(words.counts),
    )
    return np.column_stack(
        [
            np.log1p(hits),
            np.sqrt(np.minimum(100 * hits / np.maximum(words.counts, 1), 1)),
        ]
    )


def views(lexicon: np.ndarray) -> Column:
    """Build a struct column with one feature vector per view in ``FEATURE_DIMENSIONS``.

    Reads the columns ``text``, ``source``, ``lang`` and ``n_chars``.
    """

    def featurize_chunk(column: pa.Array, *metadata: pa.Array) -> pa.Array:
        texts = Texts(column)
        words = Words(texts, NOT_ALPHANUMERIC)
        hashes, vectors = words.hashes(), {}
        page_features = _page_features(texts, *map(numbers, metadata))
        features = (
            _content_features(texts, words, hashes),
            page_features,
            _toxicity_features(words, hashes, lexicon),
        )
        for (name, dim), values in zip(FEATURE_DIMENSIONS.items(), features):
            with_intercept = np.column_stack([np.ones(len(column)), values]).astype(
                np.float32
            )
            vectors[name] = to_list_array(
                with_intercept.ravel(), np.arange(len(column) + 1) * dim
            )
        return to_struct_array(**vectors)

    def featurize_batch(
        text: pa.Array, source: pa.Array, lang: pa.Array, n_chars: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                featurize_chunk(text[chunk], source[chunk], lang[chunk], n_chars[chunk])
                for chunk in iter_text_chunks(text)
            ]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for every filter on its result.
    featurize_udf = F.arrow_udf(
        featurize_batch,
        ", ".join(f"{name} array<float>" for name in FEATURE_DIMENSIONS),
    ).asNondeterministic()
    return featurize_udf(
        F.col("text").cast("string").cast("binary"),
        F.pmod(F.xxhash64("source"), F.lit(_SOURCE_SLOTS)),
        F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_SLOTS)),
        F.coalesce(F.col("n_chars").cast("long"), F.length("text"), F.lit(0)),
    )


def to_feature_matrix(table: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    """Convert one feature view produced by ``views`` to a matrix with one row per document."""
    return (
        pc.list_flatten(table[view])
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, FEATURE_DIMENSIONS[view])
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per chunk, yield each term's total and toxic document frequency and a bitmask of its toxic texts' buckets.

    Each text is assigned to one of 64 buckets by its MinHash, so near-duplicates usually share a bucket.
    """
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], 4 * 2**20):
            words = Words(Texts(batch["text"][chunk]), NOT_ALPHANUMERIC)
            hashes = words.hashes()
            is_toxic = numbers(batch["toxic"][chunk])
            min_hashes = np.full(len(is_toxic), np.iinfo(np.int64).max)
            np.minimum.at(min_hashes, words.text_numbers(), hashes.view(np.int64))

            terms = np.concatenate(_extract_terms(words, hashes))
            text_indices = np.tile(words.text_numbers(), 2)
            keys = mix64(terms.view(np.uint64)) + text_indices.view(np.uint64)
            order = np.argsort(keys)
            unique_indices = order[mark_run_starts(keys[order])]
            terms, term_indices = np.unique(terms[unique_indices], return_inverse=True)
            toxic_counts = np.bincount(
                term_indices, is_toxic[text_indices[unique_indices]]
            ).astype(np.int64)
            bucket_masks = np.zeros(len(terms), np.int64)
            np.bitwise_or.at(
                bucket_masks,
                term_indices,
                (is_toxic << min_hashes % 64)[text_indices[unique_indices]],
            )
            yield pa.record_batch(
                {
                    "term": terms,
                    "texts": np.bincount(term_indices),
                    "toxic": toxic_counts,
                    "kinds": bucket_masks,
                }
            )


def learn_lexicon(
    examples: DataFrame, min_precision: float = 0.8, max_terms: int = 10_000
) -> np.ndarray:
    """Return the terms that predict toxicity in ``examples`` (``text``, boolean ``toxic``), most frequent first.

    A term must span enough MinHash buckets; otherwise every rare word in a heavily duplicated toxic text would qualify.
    """
    df = examples.select(
        F.col("text").cast("string").cast("binary"), F.col("toxic").cast("long")
    )
    counts = df.mapInArrow(
        _count_terms, "term long, texts long, toxic long, kinds long"
    ).groupBy("term")
    counts = counts.agg(F.sum("texts"), F.sum("toxic"), F.bit_count(F.bit_or("kinds")))
    counts = counts.toDF("term", "texts", "toxic", "kinds")
    toxic_count = F.col("toxic")
    has_enough_buckets = 2 * F.col("kinds") > F.least(toxic_count, F.lit(32))
    toxic_terms = counts.filter(
        (toxic_count >= min_precision * (F.col("texts") + 1)) & has_enough_buckets
    )
    return numbers(
        toxic_terms.orderBy(F.desc("toxic"), "term").limit(max_terms).toArrow()["term"]
    )
