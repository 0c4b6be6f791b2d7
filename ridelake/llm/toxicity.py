"""Calibrated toxicity scoring with gradient-boosted trees over a small set of dense text features.

The features are the match densities of several lexicons, the proximity of abusive words to a second-person
pronoun, and the rates of capitalization, emphatic punctuation and obfuscation. Short English lexicons are
built in. Two more are learned from the labelled texts to cover other languages and slang.

Evaluating a lexicon on its own training texts leaks the labels. The examples are therefore split into
folds, and each example's features are computed with the lexicon learned from the other folds. For the same
reason, the isotonic calibration is fitted only on out-of-fold margins.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.batches import (
    TokenizedTexts,
    sizes_to_offsets,
    broadcast,
    unflatten,
    flatten,
    text_function,
    sanitize_text,
)
from ridelake.llm.boosting import BoostedTrees, IsotonicCalibrator
from ridelake.llm.corpus import filter_preserving_columns, labelled_sample
from ridelake.workspace import store

REJECTION_THRESHOLD = 0.3

# Common English insults, swear words and threats.
BUILT_IN_LEXICONS = {
    "insults": "asshole bastard bitch cretin dumb dumbass idiot idiots imbecile jerk loser losers moron morons "
    "pathetic scum scumbag stupid ugly worthless",
    "profanity": "bullshit crap damn fuck fucked fucker fucking goddamn piss shit shitty stfu wtf",
    "threats": "choke kill kys lynch murder stab strangle",
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself you're u ur du dich dir dein deine ihr euch tu toi vous votre tú usted ustedes"

LEXICONS = (*BUILT_IN_LEXICONS, "learnt_sure", "learnt_likely")
FEATURES = (
    "abuse_density",
    "abuse_words",
    *(f"{name}_density" for name in LEXICONS),
    "second_person_proximity",
    "second_person_rate",
    "capital_letter_rate",
    "capital_word_rate",
    "emphatic_punctuation_rate",
    "punctuation_rate",
    "masked_word_rate",
    "stretched_word_rate",
)

# Monotonic constraints: more abuse, or abuse closer to a second-person pronoun, never lowers the score.
_MONOTONE_INCREASING_MASK = np.arange(len(FEATURES)) <= FEATURES.index(
    "second_person_proximity"
)

# Leetspeak characters and the letters they replace.
_MASKS, _MASKED = b"013457@$!", b"oieastasi"

# Punctuation to strip from the end and start of a word.
_TRAILING_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_LEADING_PUNCTUATION = _TRAILING_PUNCTUATION.replace("@", "").replace("$", "")

_STEM_LENGTHS = (4, 5, 6, 7)
_FOLDS = 5
_MIN_HASHES = 5

# Learned terms need a minimum toxic-to-clean odds ratio, and a minimum log-likelihood ratio for "likely" or "sure".
_MIN_ODDS_RATIO = 30
_LIKELY_EVIDENCE, _SURE_EVIDENCE = 6.0, 15.0


@dataclass(frozen=True)
class Lexicon:
    """Term lists for each of :data:`LEXICONS`. A term is a whole word, or a stem marked by a trailing space."""

    terms: dict[str, list[str]]

    def features(self, texts: pa.Array) -> np.ndarray:
        """Compute :data:`FEATURES` for each text. Densities are square-rooted; a text with no words gets all zeros."""
        tokens = TokenizedTexts.split(texts)
        normalized_words = _normalize_words(tokens.spellings)
        lexicon_masks = self._memberships(normalized_words)
        is_abusive = np.any(
            [mask for name, mask in lexicon_masks.items() if name != "learnt_likely"],
            axis=0,
        )
        is_pronoun = pc.is_in(
            normalized_words, pa.array(SECOND_PERSON.split())
        ).to_numpy(zero_copy_only=False)
        text_offsets = np.searchsorted(tokens.text_of, np.arange(len(texts) + 1))
        n_words = np.maximum(np.diff(text_offsets), 1)

        def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
            return np.diff(
                sizes_to_offsets(vocab_values.take(tokens.spelling_of))[text_offsets]
            )

        char_counts = _count_char_classes(tokens.spellings)
        n_chars = np.maximum(sum_per_text(char_counts["all"]), 1)
        return np.column_stack(
            [
                np.sqrt(sum_per_text(is_abusive) / n_words),
                sum_per_text(is_abusive),
                *(
                    np.sqrt(sum_per_text(lexicon_masks[name]) / n_words)
                    for name in LEXICONS
                ),
                _second_person_proximity(tokens, is_abusive, is_pronoun, len(texts)),
                sum_per_text(is_pronoun) / n_words,
                sum_per_text(char_counts["capital"]) / n_chars,
                sum_per_text((char_counts["capital"] > 1) & (char_counts["small"] == 0))
                / n_words,
                sum_per_text(char_counts["emphatic"]) / n_words,
                sum_per_text(char_counts["punctuation"]) / n_chars,
                sum_per_text(char_counts["masking"] > 0) / n_words,
                sum_per_text(char_counts["stretching"] > 0) / n_words,
            ]
        )

    def _memberships(self, normalized_words: pa.Array) -> dict[str, np.ndarray]:
        """Return a boolean mask per lexicon marking the words that match exactly or by stem."""
        all_terms = pa.array(sorted(set().union(*self.terms.values())))
        in_lexicon = [
            pc.is_in(all_terms, pa.array(terms, pa.string())).to_pylist()
            for terms in self.terms.values()
        ]
        term_flags = pa.array(np.packbits(in_lexicon, axis=0, bitorder="little")[0])
        word_flags = np.bitwise_or.reduce(
            [
                term_flags.take(pc.index_in(form, all_terms)).fill_null(0)
                for form in _candidate_terms(normalized_words)
            ]
        )
        return {
            name: word_flags & (1 << bit) != 0 for bit, name in enumerate(self.terms)
        }


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def score(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(self.trees.margins(self.lexicon.features(texts)))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents that have a ``toxic`` label in ``labels``.

    Term counting and feature extraction run in Spark. The trees are fitted on the collected feature matrix,
    whose size is bounded by ``max_examples``. The learned lexicons contain at most ``max_terms`` terms.
    """
    sample = store(labelled_sample(docs, labels, "toxic", max_examples), "examples")
    examples = sample.join(
        F.broadcast(store(_assign_weights_and_folds(sample), "families")), "doc_id"
    )
    *out_of_fold_lexicons, lexicon = _learn_lexicons(examples, max_terms)

    def extract_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        feature_matrix = np.zeros((len(texts), len(FEATURES)))
        for fold in np.unique(folds):
            row_indices = np.flatnonzero(folds.to_numpy() == fold)
            feature_matrix[row_indices] = out_of_fold_lexicons[fold].features(
                texts.take(row_indices)
            )
        return pa.array(list(feature_matrix))

    features_df = examples.withColumn(
        "features", text_function(extract_features, "array<double>")("text", "fold")
    )
    table = features_df.drop("text").toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    targets, weights, folds = (
        table[name].to_numpy() for name in ("label", "weight", "fold")
    )
    margins = np.zeros(len(targets))
    for fold in range(_FOLDS):
        is_train = folds != fold
        margins[~is_train] = BoostedTrees.fit(
            features[is_train],
            targets[is_train],
            weights[is_train],
            _MONOTONE_INCREASING_MASK,
        ).margins(features[~is_train])
    trees = BoostedTrees.fit(features, targets, weights, _MONOTONE_INCREASING_MASK)
    return ToxicityModel(
        lexicon, trees, IsotonicCalibrator.fit(margins, targets, weights)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that a document is toxic based only on its ``text``.

    Null or empty texts are scored with all-zero features, and long texts are not truncated. Identical texts
    get identical scores, and a model trained without toxic examples always returns 0. Duplicate rows are
    kept, other columns pass through unchanged, and empty input gives empty output.
    """
    broadcast_model = broadcast(docs.sparkSession, model)
    score_udf = text_function(
        lambda texts: pa.array(broadcast_model.value.score(texts)), "double"
    )
    return docs.withColumn("score", score_udf(sanitize_text("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECTION_THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all input columns unchanged."""
    return filter_preserving_columns(
        docs,
        ["text"],
        lambda df: score_toxicity(df, model).filter(F.col("score") < threshold),
    )


def _assign_weights_and_folds(sample: DataFrame) -> DataFrame:
    """Assign each example a ``weight`` and ``fold``. MinHash near-duplicates share a fold and one unit of weight.

    Otherwise, rare words in a heavily duplicated toxic text would be learned as abusive terms.
    """

    def compute_minhash_signatures(texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.split(texts)
        vocab = tokens.spellings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        token_hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocab), np.uint64)[
            tokens.spelling_of
        ]
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 63, size=(_MIN_HASHES, 3), dtype=np.uint64
            )
            | 1
        )
        signatures = []
        for text_hashes in np.split(
            token_hashes, np.searchsorted(tokens.text_of, np.arange(1, len(texts)))
        ):
            shingle_hashes = multipliers @ np.stack(
                [np.roll(text_hashes, -offset) for offset in range(3)]
            )
            signatures.append(
                shingle_hashes.view(np.int64).min(
                    axis=1, initial=np.iinfo(np.int64).max
                )
            )
        return pa.array(signatures)

    signature = text_function(compute_minhash_signatures, "array<long>")("text")
    return (
        sample.select("doc_id", F.posexplode(signature).alias("place", "hash"))
        .withColumn("sharing", F.count("*").over(Window.partitionBy("place", "hash")))
        .groupBy("doc_id")
        .agg(
            (1 / F.median("sharing")).alias("weight"),
            F.pmod(F.xxhash64(F.min("hash")), F.lit(_FOLDS)).alias("fold"),
        )
    )


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by a lexicon learned from all folds."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        tokens = TokenizedTexts.split(texts)
        terms = pa.concat_arrays(
            _candidate_terms(_normalize_words(tokens.spellings))
        ).dictionary_encode()
        stride = len(terms.dictionary) + 1
        codes = (
            terms.indices.fill_null(-1)
            .to_numpy()
            .reshape(1 + len(_STEM_LENGTHS), -1)[:, tokens.spelling_of]
        )
        text_indices, term_indices = np.divmod(
            np.sort(pc.unique((stride * tokens.text_of + codes)[codes >= 0])), stride
        )
        offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, terms.dictionary.take(term_indices))

    conditions = [
        f"fold = {fold} AND label = {label}"
        for fold in range(_FOLDS)
        for label in (0, 1)
    ]
    weighted_counts = F.array(
        *(
            F.expr(f"nvl(sum(if({condition}, weight, 0)), 0)")
            for condition in conditions
        )
    )
    totals = np.reshape(examples.agg(weighted_counts).first()[0], (_FOLDS, 2))
    clean_total, toxic_total = totals.sum(axis=0).tolist()
    text_terms = text_function(extract_distinct_terms, "array<string>")("text")
    # Holding out a fold can raise a term's odds ratio, so prefilter candidates at a fraction of the full threshold.
    candidates = (
        examples.select("fold", "label", "weight", F.explode(text_terms).alias("term"))
        .groupBy("term")
        .agg(
            weighted_counts.alias("votes"),
            F.expr("sum(weight * label) AS toxic"),
            F.expr("sum(weight * (1 - label)) AS clean"),
        )
        .filter(
            f"toxic > 1 AND toxic * {clean_total}D >= {_MIN_ODDS_RATIO / 4} * clean * {toxic_total}D"
        )
        .orderBy(F.desc("toxic"), "term")
        .limit(max_terms)
        .collect()
    )
    terms = np.array([row["term"] for row in candidates], object)
    counts = np.reshape([row["votes"] for row in candidates], (-1, _FOLDS, 2))
    built_in_terms = [words.split() for words in BUILT_IN_LEXICONS.values()]

    def build_lexicon(fold_mask: np.ndarray) -> Lexicon:
        llr_scores = _log_likelihood_ratios(
            counts[:, fold_mask].sum(axis=1), totals[fold_mask].sum(axis=0)
        )
        learned_terms = [
            terms[llr_scores >= threshold].tolist()
            for threshold in (_SURE_EVIDENCE, _LIKELY_EVIDENCE)
        ]
        return Lexicon(dict(zip(LEXICONS, [*built_in_terms, *learned_terms])))

    return [
        build_lexicon(np.arange(_FOLDS) != held_out_fold)
        for held_out_fold in range(_FOLDS + 1)
    ]


def _log_likelihood_ratios(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return each term's log-likelihood ratio against the clean/toxic base rates, or 0 if its odds ratio is too low."""
    base_rates = (totals + 1) / (totals + 1).sum()
    class_rates = (counts + 1e-9) / (counts + 1e-9).sum(axis=1, keepdims=True)
    lifts = class_rates / base_rates
    return np.where(
        lifts[:, 1] >= _MIN_ODDS_RATIO * lifts[:, 0],
        (counts * np.log(lifts)).sum(axis=1),
        0,
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, trim punctuation, decode leetspeak and collapse runs of 3+ identical letters to one."""
    data, offsets = flatten(
        pc.utf8_lower(
            pc.utf8_ltrim(
                pc.utf8_rtrim(words, _TRAILING_PUNCTUATION), _LEADING_PUNCTUATION
            )
        )
    )
    data = np.frombuffer(
        data.tobytes().translate(bytes.maketrans(_MASKS, _MASKED)), np.uint8
    )
    is_repeat = _repeated_letter_mask(data, offsets)
    drop_indices = np.flatnonzero(is_repeat | np.roll(is_repeat, -1))
    return unflatten(
        np.delete(data, drop_indices), offsets - np.searchsorted(drop_indices, offsets)
    ).cast(pa.string())


def _candidate_terms(normalized_words: pa.Array) -> list[pa.Array]:
    """Return each word's lookup terms: the word and its stems. A stem is null unless it is shorter than the word."""
    lengths = pc.utf8_length(normalized_words)
    end = np.iinfo(np.int32).max
    stemmable_words = {
        size: pc.if_else(pc.greater(lengths, size), normalized_words, None)
        for size in _STEM_LENGTHS
    }
    return [
        normalized_words,
        *(
            pc.utf8_replace_slice(words, size, end, " ")
            for size, words in stemmable_words.items()
        ),
    ]


def _count_char_classes(words: pa.Array) -> dict[str, np.ndarray]:
    """Count the characters in each word by character class."""
    data, offsets = flatten(words)
    is_letter = _byte_membership_mask(data, string.ascii_letters)
    is_obfuscated = _byte_membership_mask(data, _MASKS.decode() + "*#") & np.roll(
        is_letter, -1
    )
    is_obfuscated[offsets[1:] - 1] = False
    class_masks = {
        "all": data & 0xC0 != 0x80,
        "capital": _byte_membership_mask(data, string.ascii_uppercase),
        "small": _byte_membership_mask(data, string.ascii_lowercase),
        "emphatic": _byte_membership_mask(data, "!?"),
        "punctuation": _byte_membership_mask(data, string.punctuation),
        "masking": is_obfuscated,
        "stretching": _repeated_letter_mask(data, offsets),
    }
    return {
        char_class: np.diff(sizes_to_offsets(mask)[offsets])
        for char_class, mask in class_masks.items()
    }


def _byte_membership_mask(data: np.ndarray, chars: str) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(chr(byte) in chars for byte in range(256))), bool
    )


def _repeated_letter_mask(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag each byte that is a letter equal to the previous two bytes of the same word."""
    is_repeat = _byte_membership_mask(data, string.ascii_letters) & (
        data == np.roll(data, 1)
    )
    is_repeat[offsets[offsets < len(data)]] = False
    return is_repeat & np.roll(is_repeat, 1)


def _second_person_proximity(
    tokens: TokenizedTexts, is_abusive: np.ndarray, is_pronoun: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's inverse minimum word distance from an abusive word to a pronoun, or 0 if either is missing."""
    positions = np.flatnonzero((is_abusive | is_pronoun).take(tokens.spelling_of))
    text_indices = tokens.text_of[positions]
    abuse_flags = is_abusive[tokens.spelling_of[positions]]
    is_mixed_pair = (text_indices[1:] == text_indices[:-1]) & (
        abuse_flags[1:] != abuse_flags[:-1]
    )
    proximity = np.zeros(n_texts)
    np.maximum.at(
        proximity,
        text_indices[1:][is_mixed_pair],
        1 / np.diff(positions)[is_mixed_pair],
    )
    return proximity
