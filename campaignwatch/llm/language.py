"""Language identification word by word with a linear-chain conditional random field.

Every word gets a score per language from its affixes, character n-grams and
the lexicons it is in; learned transitions tie neighbours together, and
forward-backward turns both into probabilities per word.  Text that switches
between languages is therefore labelled in stretches.  A document's language
is the one with the most words.

The model is fitted on a bounded sample of labelled documents: at most
``SAMPLE_DOCUMENTS``, with a passage of ``SAMPLE_CHARS`` from each.  Passages of
different documents are joined into training sequences, from which the
transitions are learned.  Predictions read whole texts.

Whether a text is in learned languages at all is judged by its spelling: the
share of words made only of letter triples seen in the sample, against the share
that is usual for the languages found in the text.

Defined results: null text and text without a letter are ``und`` with score 0;
labels that are null are not learned; repeated rows are learned once; without any labelled row every document
is ``und``; repeated rows get equal results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignwatch.llm.common import first_by_hash

SAMPLE_DOCUMENTS = 1500
SAMPLE_CHARS = 300
LEXICON_WORDS = 300
HASH_BITS = 15
NO_FEATURE = 2**HASH_BITS
MAX_WORD = 24
CHAIN_WORDS = 128
UNKNOWN = "und"
# Longer runs of letters, as in scripts without spaces, are read in pieces of this length.
WORDS = re.compile(rf"[^\W\d_]{{1,{MAX_WORD}}}")
PASSES = 40
BATCH_WORDS = 200_000
# A worker remembers the scores of about so many words; it keeps their memory for the jobs after this one.
KNOWN_WORDS = 100_000
# So many words are taken to fit besides those of the text, as a few words tell little.
FIT_WORDS = 2


def words_in(text: str | None) -> list[str]:
    """Lower-cased words, of at most ``MAX_WORD`` letters each; none if there is no letter, as in signs like fractions."""
    words = WORDS.findall(text.lower()) if text else []
    return words if any(c.isalpha() for w in words for c in w) else []


def triples(word: str) -> set[str]:
    """The letter triples of a word with its ends marked."""
    marked = f"^{word}$"
    return {marked[i:i + 3] for i in range(len(word))}


def word_features(words: list[str], lexicons: dict[str, int]) -> np.ndarray:
    """Hashed affixes, n-grams and lexicon marks, one row per word; ``NO_FEATURE`` fills the places a word leaves free."""
    n, end = len(words), np.minimum([len(w) for w in words], MAX_WORD) + 1
    letters = np.zeros((n, MAX_WORD + 2), np.uint64)
    letters[:, 1:-1] = np.array(words, f"U{MAX_WORD}").view(np.uint32).reshape(n, MAX_WORD)
    letters[:, 0], letters[np.arange(n), end] = ord("^"), ord("$")
    letters = letters[:, :max(4, end.max() + 1)]

    def hashed(kind: int, grams: list[np.ndarray]) -> np.ndarray:
        h = np.uint64(kind)
        for letter in grams:
            h = (h + letter) * np.uint64(0x9E3779B97F4A7C15)
            h = h ^ (h >> np.uint64(29))
        return (h * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(64 - HASH_BITS)).astype(np.int32)

    found = []
    for size in (1, 2, 3):
        last = letters.shape[1] - size + 1
        grams = hashed(size, [letters[:, i:last + i] for i in range(size)])
        found.append(np.where(np.arange(last) + size - 1 <= end[:, None], grams, NO_FEATURE))
    for size in (2, 3, 4):
        # An affix longer than its word is padded.
        tail = np.take_along_axis(letters, np.maximum(end[:, None] - np.arange(size), 0), 1)
        found += [hashed(10 + size, list(letters[:, :size].T))[:, None], hashed(20 + size, list(tail.T))[:, None]]
    marks = np.array([lexicons.get(w, -1) for w in words])
    found.append(np.where(marks >= 0, hashed(30, [marks.astype(np.uint64)]), NO_FEATURE)[:, None])
    return np.concatenate(found, 1)


def forward_backward(scores: np.ndarray, length: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Label probabilities of chains (chain, word, label), padded beyond their length."""
    step = np.exp(transitions)
    emit = np.exp(scores - scores.max(2, keepdims=True))
    n, words, labels = emit.shape
    inside = np.arange(words)[None, :] < length[:, None]
    emit[~inside] = 1
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(1, keepdims=True)
    for t in range(1, words):
        a = (ahead[:, t - 1] @ step) * emit[:, t]
        ahead[:, t] = a / a.sum(1, keepdims=True)
    for t in range(words - 2, -1, -1):
        b = (back[:, t + 1] * emit[:, t + 1]) @ step.T
        back[:, t] = np.where(inside[:, t + 1, None], b / b.sum(1, keepdims=True), 1)
    both = ahead * back
    return both / both.sum(2, keepdims=True) * inside[:, :, None]


class WordTagger:
    """A fitted field: weights per hashed feature and label, transitions, lexicons, label names and spelling.

    ``seen`` are the letter triples of the sample, and ``usual`` is the share of a
    language's words that is made only of triples seen in other passages.
    """

    def __init__(self, labels: list[str], lexicons: dict[str, int], seen: set[str], usual: np.ndarray):
        self.labels, self.lexicons, self.seen, self.usual = labels, lexicons, seen, usual
        self.weights = np.zeros((NO_FEATURE + 1, len(labels)), np.float32)
        self.transitions = np.zeros((len(labels), len(labels)), np.float32)
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(labels)), np.float32)
        self.spelled = np.zeros(1024, bool)

    @classmethod
    def restored(cls, state: dict) -> WordTagger:
        """The tagger with the attributes in ``state``; it is kept there with the words that it meets."""
        if "tagger" not in state:
            tagger = cls.__new__(cls)
            vars(tagger).update(state)
            state["tagger"] = tagger
        return state["tagger"]

    def fit(self, sequences: list[tuple[list[str], list[int]]], passes: int = PASSES) -> WordTagger:
        """Maximises the likelihood of labelled sequences by Adam on the whole sample."""
        vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for ws, _ in sequences for w in ws))}
        features = word_features(list(vocabulary), self.lexicons)
        owner, feature = np.nonzero(features != NO_FEATURE)[0], features[features != NO_FEATURE]
        longest, k = max(len(ws) for ws, _ in sequences), len(self.labels)
        length = np.array([len(ws) for ws, _ in sequences])
        word, truth = np.zeros((len(sequences), longest), int), np.zeros((len(sequences), longest, k), np.float32)
        for i, (ws, ys) in enumerate(sequences):
            word[i, :len(ws)] = [vocabulary[w] for w in ws]
            truth[i, np.arange(len(ws)), ys] = 1
        pairs = np.einsum("sti,stj->ij", truth[:, :-1], truth[:, 1:])
        total = length.sum()
        moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (self.weights, self.transitions)]
        for turn in range(1, passes + 1):
            emit = np.stack([np.bincount(owner, self.weights[feature, j], len(features)) for j in range(k)], 1)[word].astype(np.float32)
            p = forward_backward(emit, length, self.transitions)
            error = truth - p
            by_word = np.stack([np.bincount(word.ravel(), error[:, :, j].ravel(), len(features)) for j in range(k)], 1)
            slope = np.stack([np.bincount(feature, by_word[owner, j], NO_FEATURE + 1) for j in range(k)], 1) / total - 1e-6 * self.weights
            # Expected transitions under the present model, from neighbouring marginals.
            joint = p[:, :-1, :, None] * np.exp(self.transitions)[None, None] * p[:, 1:, None, :]
            joint /= np.maximum(joint.sum((2, 3), keepdims=True), 1e-9)
            joint *= (np.arange(longest - 1)[None, :] < (length - 1)[:, None])[:, :, None, None]
            for x, g, m in zip((self.weights, self.transitions), (slope, (pairs - joint.sum((0, 1))) / total), moments):
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                x += (0.1 * (m[0] / (1 - 0.9**turn)) / (np.sqrt(m[1] / (1 - 0.99**turn)) + 1e-6)).astype(np.float32)
        return self

    def word_ids(self, words: list[str]) -> np.ndarray:
        """Rows of ``scores`` for words; new words are scored once and remembered until there are ``KNOWN_WORDS``."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
            self.scores[:] = 0
        new = [w for w in set(words) if w not in self.known]
        for i in range(0, len(new), 4096):
            part, known = new[i:i + 4096], len(self.known)
            while known + len(part) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
                self.spelled = np.concatenate([self.spelled, np.zeros_like(self.spelled)])
            for column in word_features(part, self.lexicons).T:
                self.scores[known:known + len(part)] += self.weights[column]
            self.spelled[known:known + len(part)] = [self.seen.issuperset(triples(w)) for w in part]
            self.known.update(zip(part, range(known, known + len(part))))
        return np.fromiter(map(self.known.__getitem__, words), int, len(words))


def fit_tagger(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, chars: int = SAMPLE_CHARS) -> WordTagger | None:
    """Learns from rows (doc_id, text, lang); None without any labelled text."""
    key = F.xxhash64("doc_id", "text")
    start = F.pmod(key, F.greatest(F.char_length("text") - chars, F.lit(1))) + 1
    passages = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    passages = passages.select(key.alias("key"), "lang", F.substring("text", start.cast("int"), F.lit(chars)).alias("text"))
    rows = first_by_hash(passages, "key", documents).collect()
    rows = [(r.lang, ws) for r in rows if (ws := words_in(r.text)[1:-1])]
    if not rows:
        return None
    labels = sorted({lang for lang, _ in rows})
    counts = pd.DataFrame([(lang, w) for lang, ws in rows for w in ws], columns=["lang", "word"]).value_counts().unstack("lang", fill_value=0)
    # A lexicon holds the frequent words that are mostly seen in its language.
    share = counts.div(counts.sum(axis=1), axis=0)
    lexicons = {w: j for j, lang in enumerate(counts.columns) for w in counts[lang][share[lang] > 0.6].nlargest(LEXICON_WORDS).index}
    spelling = Counter(t for _, ws in rows for t in set().union(*map(triples, ws)))
    elsewhere = {t for t, n in spelling.items() if n > 1}
    usual = pd.DataFrame([(lang, elsewhere.issuperset(triples(w))) for lang, ws in rows for w in ws], columns=["lang", "spelled"])
    usual = usual.groupby("lang")["spelled"].mean().reindex(labels).to_numpy()
    # Two passages make a sequence, so that switches between languages are seen.
    sequences = [(a + b, [labels.index(x)] * len(a) + [labels.index(y)] * len(b)) for (x, a), (y, b) in zip(rows[::2], rows[1::2] + rows[:1])]
    return WordTagger(labels, lexicons, set(spelling), usual).fit(sequences)


def predict_language(docs: DataFrame, tagger: WordTagger | None) -> Column:
    """struct<lang:string, score:double, fit:double> of the column ``text``.

    score is the share of words in that language.  fit is how many words are spelled
    like the learned languages, relative to what is usual for them; 1 or more is a good fit.
    """
    if tagger is None:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"))
    # Only arrays and plain collections are broadcast, which workers can read without this package.
    model = docs.sparkSession.sparkContext.broadcast(dict(vars(tagger)))

    def languages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = WordTagger.restored(model.value)
        for texts in batches:
            totals, spelled = np.zeros((len(texts), len(fitted.labels))), np.zeros(len(texts))
            held, owners, size = [], [], 0
            # Texts are split one by one, so that only the words of one group are held.
            for i, text in enumerate(texts):
                words = words_in(text)
                if held and size + len(words) > BATCH_WORDS:
                    add_chains(fitted, held, owners, totals, spelled)
                    held, owners, size = [], [], 0
                if words:
                    held.append(words)
                    owners.append(i)
                    size += len(words)
            if held:
                add_chains(fitted, held, owners, totals, spelled)
            best, n = totals.argmax(1), totals.sum(1)
            yield pd.DataFrame({"lang": np.where(n > 0, np.array(fitted.labels, object)[best], UNKNOWN),
                                "score": np.where(n > 0, totals.max(1) / np.maximum(n, 1e-9), 0.0).clip(0, 1),
                                "fit": np.where(n > 0, (spelled + FIT_WORDS) / (totals @ fitted.usual + FIT_WORDS), 0.0)})

    return F.pandas_udf(languages, "lang string, score double, fit double")("text")


def add_chains(tagger: WordTagger, texts: list[list[str]], owners: list[int], totals: np.ndarray, spelled: np.ndarray) -> None:
    """Adds each text's label probabilities, summed over its words, to its row of ``totals``, and its well-spelled words to ``spelled``."""
    lengths, of = [], []
    for i, words in zip(owners, texts):
        full, rest = divmod(len(words), CHAIN_WORDS)
        lengths += [CHAIN_WORDS] * full + [rest] * (rest > 0)
        of += [i] * (full + (rest > 0))
    length = np.array(lengths)
    ids = tagger.word_ids([w for words in texts for w in words])
    np.add.at(spelled, np.repeat(owners, [len(words) for words in texts]), tagger.spelled[ids])
    place = np.arange(CHAIN_WORDS)[None, :] < length[:, None]
    padded = np.zeros(place.shape, int)
    padded[place] = ids
    # Chains of like length go together, so that short texts need few steps.
    order = np.argsort(length, kind="stable")
    for part in np.array_split(order, max(1, len(order) // 256)):
        longest = length[part].max()
        p = forward_backward(tagger.scores[padded[part, :longest]], length[part], tagger.transitions)
        np.add.at(totals, np.array(of)[part], p.sum(1))


def in_known_language(docs: DataFrame, tagger: WordTagger | None, min_fit: float = 0.5) -> DataFrame:
    """The documents whose words fit the learned languages, in whatever mixture, at least ``min_fit`` times as well as is usual."""
    found = docs.select(F.struct("*").alias("doc"), predict_language(docs, tagger).alias("found"))
    return found.where((F.col("found.lang") != UNKNOWN) & (F.col("found.fit") >= min_fit)).select("doc.*")
