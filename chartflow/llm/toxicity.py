"""Tell toxic from ordinary text by how well two zstandard dictionaries compress it.

Both dictionaries hold the commonest words of ordinary text, at the same distance from the
window. The toxic one also holds what toxic texts say far oftener than others: word
beginnings, so that inflected and invented forms match too, and short words as a whole. A window that compresses
shorter with the toxic dictionary holds such a word.

A window is one word, that is a run of letters, whatever signs stand around it. Scripts without
spaces have one from each character on. It is followed by a phrase that both dictionaries know. Without the phrase,
zstandard would store so short an input as it is, and lengths would say nothing. The bytes
of windows and dictionaries are enciphered by their place in the word, so that a toxic
beginning does not match the same letters further on in a harmless word.

A text is judged by its worst passage, of whatever length. Since chance alone finds worse
passages in longer texts, the evidence asked for grows with the logarithm of their length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents of each class that a model is trained on.
SAMPLE = 1500
ORDINARY_BYTES = 500
#: A word beginning counts as toxic when at least so many toxic texts hold it, such a share of
#: them, and so many times the share of ordinary texts.
LEAST_TEXTS, LEAST_SHARE, LEAST_ODDS = 4, 0.02, 20
#: How many missed toxic texts weigh as much as one ordinary text scored as toxic.
FALSE_ALARM_COST = 5
#: Texts of up to so many words are held against the threshold itself.
SHORT_TEXT = 100
_REMEMBERED = 1 << 18


_BY_PLACE = np.random.default_rng(7).integers(0, 256, 4096, np.uint8).tobytes()


#: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
                       "\uf900-\ufaff\U00020000-\U0003ffff]+")
#: Letters with the marks that belong to them.
_WORD = re.compile(r"(?:[^\W\d_]+|[\u0300-\u036f\u0591-\u05c7\u0610-\u061a\u064b-\u065f\u0900-\u0dff"
                   r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff]+)+")
SHORTEST, SHORTEST_UNSPACED, LONGEST_UNSPACED = 4, 2, 4


def windows(text: str) -> list[str]:
    """The words of a text in lower case; in scripts without spaces, the characters from each one on."""
    text = text.lower()
    if text.isascii() or not _UNSPACED.search(text):
        return _WORD.findall(text)
    found, end = [], 0
    for run in _UNSPACED.finditer(text):
        found += _WORD.findall(text[end:run.start()])
        found += [run[0][k: k + LONGEST_UNSPACED] for k in range(max(1, len(run[0]) - 1))]
        end = run.end()
    return found + _WORD.findall(text[end:])


def _beginnings_of(word: str) -> list[str]:
    """What a dictionary can hold of a word: its beginnings, or all of a short one."""
    if _UNSPACED.match(word):
        return [word[:k] for k in range(SHORTEST_UNSPACED, len(word) + 1)]
    return [word[:k] for k in range(SHORTEST, min(len(word), 12) + 1)] or [word]


def _is_short(word: str) -> bool:
    return len(word) < SHORTEST and not _UNSPACED.match(word)


def by_place(word: str) -> bytes:
    """The word between spaces, each byte enciphered by its place.

    Short words stand there twice and have places of their own, so that they match as a whole only.
    """
    short = _is_short(word)
    plain = (f"{word} {word} " if short else f" {word} ").encode("utf-8", "replace")
    first = 64 * len(plain) if short else 0
    key = (_BY_PLACE * ((first + len(plain)) // len(_BY_PLACE) + 1))[first: first + len(plain)]
    return (int.from_bytes(plain) ^ int.from_bytes(key)).to_bytes(len(plain))


@dataclass(frozen=True)
class ToxicityModel:
    """``margin`` bytes of gain say nothing; ``threshold`` is the evidence that scores 0.5.

    Each word takes ``drift`` from its passage's evidence. Texts need ``per_doubling`` more of it
    for each doubling of their length.
    """

    toxic: bytes
    ordinary: bytes
    phrase: bytes
    margin: int = 0
    threshold: float = 1.0
    drift: float = 0.0
    per_doubling: float = 0.0

    def gain(self) -> Callable[[str], int]:
        """Bytes by which the toxic dictionary shortens a word, as a function."""
        settings = zstandard.ZstdCompressionParameters(
            window_log=18, chain_log=17, hash_log=16, search_log=5, min_match=4, target_length=32,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0)

        def compressor(content: bytes):
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=settings)
            return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)

        ordinary = compressor(self.ordinary + self.phrase)
        toxic = compressor(self.toxic + self.ordinary + self.phrase)

        def compare(word: str) -> int:
            window = by_place(word) + self.phrase
            return len(ordinary.compress(window)) - len(toxic.compress(window))

        return compare

    def found(self, texts: Iterable[str | None]) -> list[tuple[int, list[tuple[int, int]]]]:
        """Each text's number of words, and the places and gains of those with a gain above zero."""
        compare, known, found = self.gain(), {}, []
        for text in texts:
            words, gains = windows(text or ""), []
            for at, word in enumerate(words):
                gain = known.get(word)
                if gain is None:
                    gain = compare(word)
                    if len(word) < 40 and len(known) < _REMEMBERED:
                        known[word] = gain
                if gain > 0:
                    gains.append((at, gain))
            found.append((len(words), gains))
        return found

    def evidence(self, texts: Iterable[str | None]) -> list[list[int]]:
        """The gains above zero of each text's words."""
        return [[gain for _, gain in gains] for _, gains in self.found(texts)]

    def scores(self, texts: Iterable[str | None]) -> list[float]:
        """Each text's toxicity from 0 to 1."""
        scores = []
        for n, gains in self.found(texts):
            worst = worst_passage(gains, self.margin, self.drift)
            scores.append(worst / (worst + self.threshold + self.per_doubling * _doublings(n)))
        return scores


def worst_passage(gains: list[tuple[int, int]], margin: int, drift: float) -> float:
    """The largest sum of gains beyond the margin over a run of words, less ``drift`` for each word."""
    worst = current = 0.0
    last = 0
    for at, gain in gains:
        if gain > margin:
            current = max(0.0, current - drift * (at - last)) + gain - margin
            last, worst = at, max(worst, current)
    return worst


def _doublings(n_words: int) -> float:
    return math.log2(max(1.0, n_words / SHORT_TEXT))


def _beginnings(texts: list[str]) -> Counter:
    """In how many texts each word beginning and each short word occurs."""
    counts: Counter = Counter()
    for text in texts:
        counts.update({part for word in set(windows(text)) for part in _beginnings_of(word)})
    return counts


def _without_copies(texts: list[str]) -> list[str]:
    """One text for each set of three longest words, which near copies of a text mostly share."""
    return list({tuple(sorted(set(text.lower().split()), key=lambda w: (len(w), w))[-3:]): text
                 for text in texts}.values())


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Train both dictionaries on labelled texts and calibrate margin and threshold on them."""
    toxic, ordinary = _without_copies(toxic), _without_copies(ordinary)
    if not toxic or not ordinary:
        return ToxicityModel(b"", b"", b"")
    bad, good = _beginnings(toxic), _beginnings(ordinary)
    least = max(LEAST_TEXTS, LEAST_SHARE * len(toxic))
    telling = {w: n for w, n in bad.items() if n >= least
               and n / len(toxic) >= LEAST_ODDS * (good[w] + 0.5) / len(ordinary)}
    # A beginning that nearly always goes on the same way is covered by the longer one.
    longer: Counter = Counter()
    for word, n in telling.items():
        longer[word[:-1]] = max(longer[word[:-1]], n)
    chosen = sorted((n, w) for w, n in telling.items() if longer[w] < 0.9 * n)
    common = [w for w, _ in sorted(
        ((w, n) for w, n in good.items() if not _is_short(w)), key=lambda x: (-x[1], x[0]))[:2000]]
    model = ToxicityModel(b"".join(by_place(w) for _, w in chosen),
                          b"".join(map(by_place, common))[:ORDINARY_BYTES],
                          b"".join(map(by_place, common[-6:])))
    return _calibrated(model, model.found(toxic), model.found(ordinary))


def _calibrated(model: ToxicityModel, toxic: list, ordinary: list) -> ToxicityModel:
    """``model`` with the settings that find most toxic texts at few false alarms.

    The false alarms are those among the fifth of the ordinary texts, by length, that has most.
    """
    ordinary = sorted(ordinary, key=lambda found: found[0])
    n_words = max(1, sum(n for n, _ in ordinary))
    lengths = [np.array([_doublings(n) for n, _ in side]) for side in (toxic, ordinary)]
    best, settings = 0.0, {}
    for margin in range(8):
        # Twice what chance finds in ordinary texts, so that their passages stay short.
        drift = 2 * sum(g - margin for _, gains in ordinary for _, g in gains if g > margin) / n_words
        worst = [np.array([worst_passage(gains, margin, drift) for _, gains in side])
                 for side in (toxic, ordinary)]
        for per_doubling in (0.0, 0.5, 1.0, 1.5, 2.0, 3.0):
            high, low = (np.where(w > 0, w - per_doubling * k, 0.0) for w, k in zip(worst, lengths))
            cuts = np.unique(np.maximum(np.concatenate((high, low, [0.0])), 0.0))
            alarms = np.max([(part[:, None] > cuts).mean(axis=0)
                             for part in np.array_split(low, 5) if len(part)], axis=0)
            right = (high[:, None] > cuts).mean(axis=0) - FALSE_ALARM_COST * alarms
            k = int(right.argmax())
            above = high[high > cuts[k]]
            if right[k] > best and len(above):
                best = right[k]
                settings = {"margin": margin, "threshold": float(cuts[k] + above.min()) / 2,
                            "drift": drift, "per_doubling": per_doubling}
    return replace(model, **(settings or {"margin": 7}))


def train(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on up to ``sample`` documents of each class of ``labels.toxic``.

    The sample is the lowest hashes of doc_id, so it is the same on every run. Labels that are
    null or contradict each other, and texts that are null, are left out.
    """
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(
        F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).filter("toxic = other")
    chosen = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id")
              .select("doc_id", "toxic").limit(sample) for k in (1, 0)]
    rows = documents.select("doc_id", "text").dropna().join(
        F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text").collect()
    return fit(*(sorted(r.text for r in rows if r.toxic == k) for k in (1, 0)))


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with a column ``toxicity`` from 0 to 1; 0.5 and more is toxic.

    Only the text counts, all of it. Null and empty texts score 0. An existing column of that
    name is replaced.
    """
    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(texts.to_pylist()), pa.float64())

    return documents.withColumn("toxicity", toxicity("text"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those that a model trained on ``labels`` scores as toxic."""
    scored = score(documents, train(documents, labels))
    return scored.filter("toxicity < 0.5").select(documents.columns)
