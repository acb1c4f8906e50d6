"""Lexicon-based toxicity scoring, using Aho-Corasick matching on text normalised to undo obfuscation.

A text's score is ``sigmoid(bias + sum of hit weights / length factor)``. Hits inside an exception phrase, such as
the first word of "trash can", are ignored. ``learn_lexicon`` learns terms and weights from labelled documents.
"""

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.llm.batches import CharacterMap, as_text, text_slices
from pagetide.llm.columns import with_struct_fields
from pagetide.llm.shingles import shingle_hashes
from pagetide.llm.training import Adam, labelled_sample, sigmoid
from pagetide.sources.scratch import materialized

# Cyrillic, Greek and a few Latin homoglyphs of each ASCII letter. "l" is normalised to "i" because
# "1" and "I" are used as substitutes for both.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙıӏlL",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Digits and symbols used as substitutes for letters.
LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
LEETSPEAK_PATTERN = re.compile(r"[0-9@$!]+")
TRAILING_SYMBOLS_PATTERN = re.compile(r"!|[@$]{3}")

# Common English insults, and harmless phrases that contain one. Used as defaults until a lexicon is trained.
INSULTS = (
    "asshole*",
    "bastard*",
    "bitch*",
    "cretin*",
    "dimwit*",
    "dumbass*",
    "halfwit*",
    "idiot*",
    "imbecile*",
    "jackass*",
    "jerk",
    "kill yourself",
    "loser*",
    "moron*",
    "scum",
    "scumbag*",
    "shut up",
    "stupid",
    "trash",
)
HARMLESS_PHRASES = (
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "losers bracket",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash bin*",
    "trash can",
    "trash cans",
    "trash collection",
)
# Initial weight, before tuning, of a term that appears only in toxic texts.
FULL_WEIGHT = 10.0
STEM_LENGTHS = range(4, 9)
TOXICITY_THRESHOLD = 0.5
# Training target for clean texts. A target of 0 would push the bias too low to detect a few insults in a long text.
MIN_RISK = 0.003


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exceptions, matched as whole words or phrases. A trailing ``*`` matches any word suffix."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0


BASE_LEXICON = Lexicon(dict.fromkeys(INSULTS, FULL_WEIGHT), HARMLESS_PHRASES)


def length_factor(word_counts: np.ndarray) -> np.ndarray:
    """Return a square-root length normaliser, so extra text dilutes one insult but does not mask sustained abuse."""
    return np.sqrt(1 + word_counts / 500)


def _normalise_character(character: str) -> str:
    category = unicodedata.category(character)
    if category in ("Cf", "Mn", "Me"):
        return ""
    return HOMOGLYPH_TO_LETTER.get(character) or (
        character.casefold() if category[0] in "LMN" else " "
    )


def _decode_leetspeak(match: re.Match) -> str:
    """Decode digits and symbols adjacent to a word. Leave standalone numbers and trailing punctuation unchanged."""
    symbols, text = match.group(), match.string
    if text[match.end() : match.end() + 1].isalpha() and "!!" not in symbols:
        return symbols.translate(LEETSPEAK_TABLE)
    if text[match.start() - 1 : match.start()].isalpha():
        suffix = TRAILING_SYMBOLS_PATTERN.split(symbols, maxsplit=1)[0]
        return suffix.translate(LEETSPEAK_TABLE) + symbols[len(suffix) :]
    return symbols


class Matcher:
    """Aho-Corasick matcher that finds all terms and exceptions of a lexicon in a single pass."""

    def __init__(self, lexicon: Lexicon):
        self.characters = CharacterMap(_normalise_character)
        self.automaton = ahocorasick.Automaton()
        for index, entry in [
            *enumerate(lexicon.weights),
            *((None, phrase) for phrase in lexicon.exceptions),
        ]:
            if (pattern := self.pattern(entry)).strip():
                self.automaton.add_word(pattern, (index, len(pattern)))
        self.automaton.make_automaton()

    def readings(self, text: str) -> list[list[str]]:
        """Tokenise a text into lowercase words, replacing homoglyphs and removing invisible characters.

        The first token list has leetspeak decoded. If decoding changes the text, a second list leaves it undecoded.
        """
        normalised = unicodedata.normalize("NFKC", text)
        decoded = LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalised)
        return [
            variant.translate(self.characters).split()
            for variant in dict.fromkeys([decoded, normalised])
        ]

    def pattern(self, entry: str) -> str:
        return (
            " "
            + " ".join(self.readings(entry)[0])
            + ("" if entry.endswith("*") else " ")
        )

    def _hits(self, words: list[str]) -> Iterator[int]:
        matches = (
            self.automaton.iter(f" {' '.join(words)} ") if len(self.automaton) else ()
        )
        exception_end = -1
        for _, is_term, end, index in sorted(
            (end - size, i is not None, end, i) for end, (i, size) in matches
        ):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield index

    def find(self, text: str) -> tuple[list[int], int]:
        """Return the lexicon indices of hits in either tokenisation, excluding exceptions, and the word count."""
        words, *other_variants = self.readings(text)
        hits = list(self._hits(words))
        for variant in other_variants:
            hits += (Counter(self._hits(variant)) - Counter(hits)).elements()
        return hits, len(words)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by their minimum or maximum shingle hash, which near-duplicates almost always share.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    """

    @F.arrow_udf("array<long>")
    def get_min_max_hashes(texts: pa.Array) -> pa.Array:
        hash_sets = (shingle_hashes(as_text(text), 5).view(np.int64) for text in texts)
        return pa.array(
            [hashes[[0, -1]] if len(hashes) else None for hashes in hash_sets],
            pa.list_(pa.int64()),
        )

    min_draws = [
        F.min("draw").over(Window.partitionBy("label", F.col("ends")[i]))
        for i in (0, 1)
    ]
    hashed = examples.select(
        "draw", "label", get_min_max_hashes("text").alias("ends")
    ).withColumn("first", F.least(*min_draws))
    return examples.join(
        F.broadcast(hashed.filter("draw = first").select("draw")), "draw"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matcher = Matcher(Lexicon({}))
    for batch in batches:
        counts_by_label = {0: Counter(), 1: Counter()}
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            counts_by_label[label].update(set(matcher.readings(as_text(text))[0]))
        for label, counter in counts_by_label.items():
            counts = np.fromiter(counter.values(), np.int64)
            yield pa.record_batch(
                [pa.array(counter, pa.string()), counts * label, counts],
                ["word", "toxic", "seen"],
            )


def _select_discriminative_terms(
    examples: DataFrame, max_terms: int, min_precision: float
) -> list[tuple[str, float]]:
    """Return (term, precision) for words and stems that predict toxicity, most significant first.

    Significance is a binomial log-likelihood ratio, with a threshold corrected for multiple comparisons.
    """
    sums = [F.sum(name).alias(name) for name in ("toxic", "seen")]
    partial_counts = _drop_near_duplicates(examples).mapInArrow(
        _count_words, "word string, toxic long, seen long"
    )
    with materialized(partial_counts.groupBy("word").agg(*sums)) as words:
        toxic_count, total_count, vocab_size = words.agg(
            *sums, F.count_if(F.col("seen") > 2)
        ).first()
        if not toxic_count or toxic_count == total_count:
            return []
        stems = [
            F.when(
                F.length("word") >= n, F.concat(F.left("word", F.lit(n)), F.lit("*"))
            )
            for n in STEM_LENGTHS
        ]
        terms = (
            words.withColumn("term", F.explode(F.array("word", *stems)))
            .dropna()
            .groupBy("term")
            .agg(*sums)
        )
        rate = F.col("toxic") / F.col("seen")
        base_rate = toxic_count / total_count
        divergence = rate * F.log(rate / base_rate) + F.coalesce(
            (1 - rate) * F.log((1 - rate) / (1 - base_rate)), F.lit(0)
        )
        scored = terms.select(
            "term",
            rate.alias("precision"),
            (F.col("seen") * divergence).alias("evidence"),
        )
        meets_precision = F.col("precision") >= base_rate + min_precision * (
            1 - base_rate
        )
        significant = scored.filter(
            meets_precision & (F.col("evidence") >= float(np.log(2 + vocab_size)))
        )
        # A stem needs clearly stronger evidence to outrank a longer stem or a whole word.
        term_length = F.when(F.col("term").endswith("*"), F.length("term")).otherwise(
            STEM_LENGTHS.stop + 1
        )
        rank_score = F.col("evidence") * (1 + term_length / 50)
        return [
            row[:2]
            for row in significant.orderBy(rank_score.desc(), "term")
            .limit(max_terms)
            .collect()
        ]


def _tune_weights(lexicon: Lexicon, examples: DataFrame, steps: int = 400) -> Lexicon:
    """Fit a logistic regression on hit counts, initialised at and weakly regularised towards the lexicon's weights.

    Words that merely co-occur with insults lose their weight if they also appear in clean texts.
    """

    def count_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            matches = [matcher.find(as_text(text)) for text in batch["text"]]
            hits = pa.array(
                [list(Counter(term_ids).items()) for term_ids, _ in matches],
                pa.map_(pa.int32(), pa.int32()),
            )
            word_counts = pa.array([count for _, count in matches], pa.int64())
            yield pa.record_batch(
                [batch["draw"], batch["label"], word_counts, hits],
                ["draw", "label", "words", "hits"],
            )

    rows = examples.mapInArrow(
        count_hits, "draw long, label int, words long, hits map<int, int>"
    ).collect()
    rows.sort(key=lambda row: row.draw)
    labels = np.array([row.label for row in rows])
    factors = length_factor(np.array([row.words for row in rows]))
    sparse_entries = [
        (i, term_id, count)
        for i, row in enumerate(rows)
        for term_id, count in sorted(row.hits.items())
    ]
    if not sparse_entries or labels.min() == labels.max():
        return lexicon
    row_ids, term_ids, counts = np.array(sparse_entries).T
    features = counts / factors[row_ids]
    targets = np.maximum(labels, MIN_RISK)
    initial = {
        "terms": np.array(list(lexicon.weights.values()), float),
        "bias": np.array([lexicon.bias], float),
    }
    weights = {name: value.copy() for name, value in initial.items()}
    optimiser = Adam(weights)
    for step in range(steps):
        errors = (
            sigmoid(
                weights["bias"]
                + np.bincount(row_ids, features * weights["terms"][term_ids], len(rows))
            )
            - targets
        )
        gradients = {
            "terms": np.bincount(
                term_ids, features * errors[row_ids], len(lexicon.weights)
            ),
            "bias": errors.sum(),
        }
        optimiser.step(
            {n: gradients[n] + 0.05 * (weights[n] - initial[n]) for n in initial},
            0.2 * (1 - step / steps),
        )
        np.maximum(weights["terms"], 0, out=weights["terms"])
    tuned = {
        term: weight
        for term, weight in zip(lexicon.weights, weights["terms"].round(3).tolist())
        if weight
    }
    return Lexicon(tuned, lexicon.exceptions, round(weights["bias"].item(), 3))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = BASE_LEXICON,
    max_examples: int = 50_000,
    max_terms: int = 20_000,
    min_precision: float = 0.7,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> Lexicon:
    """Extend ``base`` with terms that predict toxicity, then tune all weights.

    Reads the full text of at most ``max_examples`` labelled documents and adds at most ``max_terms`` terms. A
    term's precision must be at least ``base_rate + min_precision * (1 - base_rate)``. Only terms and per-example
    hit counts are collected to the driver. Returns ``base`` unchanged unless both classes are present.
    """
    with materialized(
        labelled_sample(docs, labels, label_col, max_examples, key_col, text_col)
    ) as examples:
        matcher = Matcher(base)
        weights = dict(base.weights)
        trie = ahocorasick.Automaton()
        for term in weights:
            trie.add_word(matcher.pattern(term), None)
        for term, precision in _select_discriminative_terms(
            examples, max_terms, min_precision
        ):
            pattern = matcher.pattern(term)
            # Avoid double-counting a word: skip a term if a stronger prefix or extension of it is already included.
            if not trie.match(pattern) and not any(
                pattern[:size] in trie for size in range(2, len(pattern))
            ):
                trie.add_word(pattern, None)
                weights[term] = FULL_WEIGHT * precision
        return _tune_weights(Lexicon(weights, base.exceptions, base.bias), examples)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = BASE_LEXICON, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_hits`` and ``terms`` (the matched lexicon entries) without a shuffle.

    Texts are never truncated. A null or empty text scores the same as any text without hits. Rows are scored
    independently, so duplicates are kept and get the same score. Empty input produces empty output.
    """

    @F.arrow_udf("score double, n_hits long, terms array<string>")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon)
        terms = list(lexicon.weights)
        weights = list(lexicon.weights.values())
        for batch in batches:
            for texts in text_slices(batch):
                hits, word_counts = zip(*map(matcher.find, texts))
                weight_sums = np.array(
                    [sum(weights[i] for i in term_ids) for term_ids in hits], float
                )
                scores = sigmoid(
                    lexicon.bias + weight_sums / length_factor(np.array(word_counts))
                )
                matched_terms = pa.array(
                    [sorted({terms[i] for i in term_ids}) for term_ids in hits],
                    pa.list_(pa.string()),
                )
                hit_counts = np.fromiter(map(len, hits), np.int64)
                yield pa.StructArray.from_arrays(
                    [scores, hit_counts, matched_terms], ["score", "n_hits", "terms"]
                )

    return with_struct_fields(docs, score_batches(text_col), "score", "n_hits", "terms")
