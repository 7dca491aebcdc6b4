"""Toxicity of texts, also where insults are written so that filters miss them.

Words with digits or signs for letters, with repeated letters or with spaces
between letters pass through a noisy channel.  Every character allows a few
letters, or none where it repeats or merely parts others; a Viterbi search finds
the most probable word in this lattice under a model of letter pairs, counted in
the whole corpus.  Letters that all stand apart may be several words: a second search
places the word boundaries, by how common words are.  The text is then scored by its
words, the restored included.

Which words tell toxic texts is learned from labels.  Near copies of a labelled
text count once, or a toxic text with many copies would make all of its words
suspicious.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.textscan import LOWER, Words, byte_hashes, contains, pieces, text_bytes, word_table
from tidemark.sources.tables import written

#: One of so many documents is held out from the labels.
FOLDS = 5
#: Evidence (a log-likelihood ratio) that a word needs to be chosen.
EVIDENCE = 30.0
#: Least shingles by which near copies among the labelled texts are known.
SKETCH = 8
#: Up to so many labels, of an id and a number each, go to the texts; beyond, both are shuffled.
SENT_LABELS = 1_000_000
#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "<": "c", "{": "c", "#": "h"}
#: Signs that may part the letters of one word.
PARTING = ".,-_*~'\"`:;/\\^=+!|()"
#: Numbers, prices, dates and the like, which are no words in disguise.
NUMBER = re.compile(rb"[-<>('\"*\[{~=]*[-+$#]?[0-9]+(?:[-.,:/+*=()_]{1,3}[0-9]+)*[%$+#]?[-.,:;!?)>'\"*\]}]*")
#: Repeated signs that may each be a letter, as in "a$$".
TWICE = re.compile(rb"([0-9@$!|+(<{#])\1")
#: Log probabilities of a word that the labelled texts do not hold, and of each of its letters.
_UNKNOWN, _LETTER = np.log(0.1), -np.log(26)
_LETTERS = np.isin(np.arange(256), np.arange(97, 123))
_SIGNS = np.isin(np.arange(256), [ord(c) for c in LOOKALIKES])
_MARKS = _SIGNS & ~np.isin(np.arange(256), np.arange(48, 58))
#: Costs, as log probabilities, of reading a character as another letter and of passing over one.
_REPLACED, _PASSED, _KEPT_SIGN = -1.0, -0.7, -30.0


def _allowed() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte, up to two letters behind it (26: none) and the log probabilities of
    these and of no letter."""
    letter, read, none = np.full((256, 2), 26), np.full((256, 2), -np.inf), np.full(256, _KEPT_SIGN)
    for b in range(97, 123):
        letter[b, 0], read[b, 0], none[b] = b - 97, 0.0, -np.inf
    for sign, letters in LOOKALIKES.items():
        for k, x in enumerate(letters):
            letter[ord(sign), k], read[ord(sign), k] = ord(x) - 97, _REPLACED
    for sign in PARTING:
        none[ord(sign)] = _PASSED
    return letter, read, none


LETTER, READ, NONE = _allowed()


def restore(words: list[bytes], pairs: np.ndarray, repeats: bool = True) -> list[bytes]:
    """The most probable plain word behind each lower-case one.

    ``pairs`` are log probabilities of a letter after another; row and column 26
    stand for the start and end of a word.  With ``repeats``, a repeated character
    may be none of its own.
    """
    out: list[bytes] = [b""] * len(words)
    by_size: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_size.setdefault(len(word), []).append(i)
    for size, own in by_size.items():
        step = max(1, 200_000 // max(1, size))
        for k in range(0, len(own), step):
            part = own[k:k + step]
            seen = np.frombuffer(b"".join(words[i] for i in part), dtype=np.uint8).reshape(len(part), size)
            for i, word in zip(part, _decoded(seen, pairs, repeats)):
                out[i] = word
    return out


def _decoded(seen: np.ndarray, pairs: np.ndarray, repeats: bool) -> list[bytes]:
    count, size = seen.shape
    best = np.full((count, 27), -np.inf)
    best[:, 26] = 0.0
    came = np.zeros((size, count, 27), dtype=np.int8)
    rows, after = np.arange(count), np.ascontiguousarray(pairs.T)
    for k in range(size):
        new = np.full((count, 27), -np.inf)
        for option in (0, 1):
            some = np.flatnonzero(READ[seen[:, k], option] > -np.inf)
            letter = LETTER[seen[some, k], option]
            chance = best[some] + after[letter]
            source = chance.argmax(axis=1)
            new[some, letter] = chance[np.arange(len(some)), source] + READ[seen[some, k], option]
            came[k, some, letter] = source
        passed = NONE[seen[:, k]]
        if k and repeats:
            passed = np.where(seen[:, k] == seen[:, k - 1], np.maximum(passed, _PASSED), passed)
        stay = best + passed[:, None]
        better = stay >= new
        came[k][better] = -1
        best = np.where(better, stay, new)
    state = (best + pairs[None, :, 26]).argmax(axis=1)
    text = np.zeros((count, size), dtype=np.uint8)
    for k in range(size - 1, -1, -1):
        source = came[k, rows, state]
        text[:, k] = np.where(source >= 0, state + 97, 0)
        state = np.where(source >= 0, source, state)
    return [row.tobytes().replace(b"\0", b"") for row in text]


def _letter_pairs(batches):
    """How often each letter follows another, or begins or ends a word."""
    total = np.zeros((27, 27), dtype=np.int64)
    for batch in pieces(batches):
        data, offsets = text_bytes(batch["text"])
        place = np.where(_LETTERS[LOWER[data]], LOWER[data].astype(np.int64) - 97, 26)
        place = np.insert(place, offsets, 26)
        total += np.bincount(place[:-1] * 27 + place[1:], minlength=729).reshape(27, 27)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(729)), pa.array(total.ravel())], ["pair", "n"])


def _hashes(words: list[bytes]) -> np.ndarray:
    ends = np.cumsum([0, *map(len, words)])
    return byte_hashes(np.frombuffer(b"".join(words), dtype=np.uint8))(ends[:-1], ends[1:])


def _sizes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, words), np.int64, len(words))


def _bare_disguise(word: bytes) -> bool:
    """Whether a word without letters may be one written in signs, as "@$$"."""
    return len({b for b in word if _SIGNS[b]}) > 1 and not NUMBER.fullmatch(word)


def _features(column: pa.Array, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Text, hash and size of every word, plain and restored; text and letters of every run of
    single characters."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    plain, words = Words(data, offsets, word_table()), Words(data, offsets)
    count = lambda flags: np.concatenate(([0], np.cumsum(flags)))
    within = lambda sums: sums[words.ends] - sums[words.starts]
    letters, signs = within(count(_LETTERS[data])), within(count(_SIGNS[data] | np.isin(data, [ord(c) for c in PARTING])))
    twice = np.zeros(len(data), dtype=bool)
    twice[1:] = (data[1:] == data[:-1]) & _LETTERS[data[1:]]
    ends = words.ends - 1
    signs -= (np.isin(data[ends], [ord(c) for c in ".,;:!"]) & (signs > 0)) if len(ends) else 0
    odd = (letters > 0) & ((signs > 0) | (within(count(twice)) > 0))
    raw = data.tobytes()
    bare = np.flatnonzero((letters == 0) & (within(count(_SIGNS[data])) > 1) & (within(count(_MARKS[data])) > 0) & (within(count(data > 127)) == 0))
    odd[[i for i in bare.tolist() if _bare_disguise(raw[words.starts[i]:words.ends[i]])]] = True
    _, first, which = np.unique(words.hashes[odd], return_index=True, return_inverse=True)
    at = np.flatnonzero(odd)
    forms = [raw[words.starts[i]:words.ends[i]] for i in at[first]]
    double = np.array([bool(TWICE.search(x)) for x in forms], dtype=bool)
    written_out = restore([x for x, two in zip(forms, double) if two], pairs, repeats=False)
    as_written, written_sizes = _hashes(written_out), _sizes(written_out)
    again = np.flatnonzero(double[which])
    # Three or more single characters in a row are the letters of one word.
    single = (words.ends - words.starts == 1) & (_LETTERS | _SIGNS)[data[words.starts]]
    joins = single[1:] & single[:-1] & (words.text[1:] == words.text[:-1])
    edges = np.diff(np.concatenate(([0], joins.astype(np.int8), [0])))
    # The first or last may also be a word of its own, as in "a l o u t".
    runs = [(a, b) for a, b in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)) if b - a > 1]
    spaced = [(a + i, b + 1 - j) for a, b in runs for i, j in ((0, 0), (1, 0), (0, 1), (1, 1)) if b + 1 - j - a - i > 2]
    joined = lambda a, b: data[words.starts[a:b]].tobytes()
    forms += [joined(a, b) for a, b in spaced]
    read = restore(forms, pairs)
    restored, sizes = _hashes(read), _sizes(read)
    again, twin = at[again], (np.cumsum(double) - 1)[which[again]]
    owners = lambda found: words.text[np.array([a for a, _ in found], dtype=np.int64)]
    return (np.concatenate((plain.text, words.text[odd], words.text[again], owners(spaced))),
            np.concatenate((plain.hashes, restored[which], as_written[twin], restored[len(first):])),
            np.concatenate((plain.ends - plain.starts, sizes[which], written_sizes[twin], sizes[len(first):])),
            owners(runs), [joined(a, b + 1) for a, b in runs])


def _parted(letters: bytes, known: np.ndarray, chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the most probable words that the letters make up, one after another.

    ``known`` are hashes of words, ascending, ``chances`` their log probabilities and
    ``sizes`` the sizes that words have, ascending."""
    n, sizes = len(letters), sizes[sizes <= len(letters)]
    hashes = byte_hashes(np.frombuffer(letters, dtype=np.uint8))
    best, size = np.full(n + 1, -np.inf), np.zeros(n + 1, dtype=np.int64)
    best[0] = 0.0
    step = max(1, 131_072 // len(sizes))
    for k in range(0, n, step):
        ends = np.arange(k, min(n, k + step))[:, None] + 1
        found = hashes(np.maximum(ends - sizes, 0), ends)
        place = np.minimum(np.searchsorted(known, found), len(known) - 1)
        value = np.maximum(np.where(known[place] == found, chances[place], -np.inf), _UNKNOWN + _LETTER * sizes)
        for end, row in zip(ends[:, 0].tolist(), value):
            fits = sizes[:np.searchsorted(sizes, end, side="right")]
            chance = best[end - fits] + row[:len(fits)]
            most = chance.argmax()
            size[end], best[end] = fits[most], chance[most]
    cuts = [n]
    while cuts[-1]:
        cuts.append(cuts[-1] - int(size[cuts[-1]]))
    cuts = np.array(cuts[::-1])
    return hashes(cuts[:-1], cuts[1:])


@dataclass
class Toxicity:
    """Letter pairs of the corpus; words (by hash, ascending) that tell toxic texts, with the share
    of toxic texts among those that hold them; that share among texts without such words;
    words of several labelled texts (by hash, ascending) with their log probabilities; and the
    sizes, ascending, that these (and one) and the telling words have."""

    pairs: np.ndarray
    words: np.ndarray
    shares: np.ndarray
    rest: float
    known: np.ndarray
    chances: np.ndarray
    sizes: np.ndarray
    telling_sizes: np.ndarray

    def _among_runs(self, runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Run and hash of the words in runs of single characters that hold a telling word anywhere."""
        ends = self.pairs[:, 26:] + self.pairs[26:]
        read = restore(runs, np.maximum(self.pairs, np.where(np.arange(27) < 26, ends, -np.inf)), repeats=False)
        data = np.frombuffer(b"\0".join(read), dtype=np.uint8)
        hashes, hit = byte_hashes(data), np.zeros(len(data), dtype=bool)
        for size in self.telling_sizes.tolist():
            found = hashes.windows(size)
            hit[:len(found)] |= contains(self.words, found)
        some = np.unique(np.searchsorted(np.cumsum([len(x) + 1 for x in read]), np.flatnonzero(hit), side="right"))
        words = [_parted(read[i], self.known, self.chances, self.sizes) for i in some]
        return np.repeat(some, [len(x) for x in words]), np.concatenate([np.zeros(0, np.uint64), *words])

    def score(self, column: pa.Array) -> np.ndarray:
        text, hashes, _, owners, runs = _features(column, self.pairs)
        if runs and len(self.words):
            run, within = self._among_runs(runs)
            text, hashes = np.concatenate((text, owners[run])), np.concatenate((hashes, within))
        known = contains(self.words, hashes)
        found = pd.unique(text[known] * np.int64(len(self.words) + 1) + np.searchsorted(self.words, hashes[known]))
        text, word = np.divmod(found, len(self.words) + 1)
        clean = np.bincount(text, np.log1p(-self.shares[word]), len(column)) + np.log1p(-self.rest)
        return 1 - np.exp(clean)


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of words that toxic texts hold more often than clean ones, else 0."""
    seen, rate = toxic + clean, n_toxic / max(1, n_toxic + n_clean)
    part = lambda n, share: n * np.log(np.maximum(n, 1e-9) / np.maximum(seen * share, 1e-9))
    return np.where(toxic > seen * rate, 2 * (part(toxic, rate) + part(clean, 1 - rate)), 0.0)


def _chosen(names: np.ndarray, bad: np.ndarray, good: np.ndarray, n_toxic: int, n_clean: int) -> tuple[np.ndarray, np.ndarray]:
    """Words with enough evidence that are in more toxic (``bad``) than clean texts, in the order
    given, and the share of toxic texts among those that hold them."""
    best = (bad > good) & (_evidence(bad, good, n_toxic, n_clean) >= EVIDENCE)
    return names[best], bad[best] / (bad[best] + good[best] + 1)


def _copies(rows: DataFrame) -> DataFrame:
    """The ``row`` of every text that shares one of its least shingles with a text before it."""
    shingles = rows.select("row", F.explode("sketch").alias("shingle"))
    first = shingles.groupBy("shingle").agg(F.min("row").alias("first"), F.count("*").alias("n")).where("n > 1")
    return shingles.join(first, "shingle").where("first < row").select("row").distinct()


def _labelled(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """The texts that have a label, with it; labels are narrow, so that few of them spare shuffling the texts."""
    return texts.join(F.broadcast(labels) if labels.count() <= SENT_LABELS else labels, "doc_id")


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> Toxicity:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) which words tell toxic texts.

    All labels are used but those whose id as text has a CRC-32 divisible by five.
    Letter pairs are counted in all documents.  Null labels are ignored.  With labels of
    one kind or none, every text gets the same score, below one half.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = texts.select("text").mapInArrow(_letter_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    pairs = np.ones(729)
    pairs[[r["pair"] for r in counts]] += [r["n"] for r in counts]
    pairs = pairs.reshape(27, 27)
    pairs[26, 26] = 1
    pairs = np.log(pairs / pairs.sum(axis=1, keepdims=True))

    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS != 0
    known_labels = labels.where(learn & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))

    def features(batches):
        for batch in pieces(batches):
            text, hashes, sizes, _, _ = _features(batch["text"], pairs)
            frame = pd.DataFrame({"text": text, "hash": hashes, "size": sizes}).drop_duplicates(["text", "hash"]).sort_values("text", kind="stable")
            ends = np.cumsum(np.bincount(frame["text"], minlength=len(batch)))
            found, long = (np.split(frame[c].to_numpy(), ends[:-1]) for c in ("hash", "size"))
            words = Words(*text_bytes(batch["text"]))
            start, shingles = words.windows(5)
            shingles = np.split(shingles, np.searchsorted(words.text[start], np.arange(1, len(batch))))
            least = [np.unique(x)[:SKETCH].view(np.int64) for x in shingles]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["toxic"], pa.array([x.view(np.int64) for x in found], pa.list_(pa.int64())),
                                              pa.array(long, pa.list_(pa.int64())), pa.array(least, pa.list_(pa.int64()))], ["row", "toxic", "words", "sizes", "sketch"])

    rows = written(_labelled(texts, known_labels).select(F.monotonically_increasing_id().alias("row"), "text", "toxic")
                   .mapInArrow(features, "row long, toxic int, words array<long>, sizes array<long>, sketch array<long>"))
    rows = rows.join(written(_copies(rows)), "row", "left_anti").select("toxic", "words", "sizes")
    n_toxic, n_clean = rows.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    # A word of one text alone has too little evidence and says nothing of how common it is.
    counts = (rows.select("toxic", F.explode(F.arrays_zip("words", "sizes")).alias("word")).groupBy("word.words")
              .agg(F.sum("toxic").alias("bad"), F.count("*").alias("seen"), F.max("word.sizes").alias("size")).where("seen > 1").toArrow())
    known, bad, seen, sizes = (counts[name].to_numpy() for name in ("words", "bad", "seen", "size"))
    order = np.argsort(known.view(np.uint64))
    known, bad, seen, sizes = known.view(np.uint64)[order], bad[order], seen[order], sizes[order]
    chosen, shares = _chosen(known, bad, seen - bad, n_toxic, n_clean)

    def untold(batches):
        for batch in batches:
            held = batch["words"]
            owner = np.repeat(np.arange(len(batch)), held.value_lengths().to_numpy(zero_copy_only=False))
            words = held.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            rest = np.ones(len(batch), dtype=bool)
            rest[owner[contains(chosen, words)]] = False
            bad = batch["toxic"].to_numpy()[rest].sum()
            yield pa.RecordBatch.from_arrays([pa.array([int(x)]) for x in (rest.sum(), bad, len(words))], ["n", "toxic", "words"])

    n, n_toxic, total = rows.mapInArrow(untold, "n long, toxic long, words long").agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "toxic", "words"))).first()
    return Toxicity(pairs, chosen, shares, (n_toxic + 1) / (n + 3), known, np.log(seen / max(1, total)),
                    np.union1d(sizes, [1]), np.unique(sizes[contains(chosen, known)]))


def with_toxicity(docs: DataFrame, model: Toxicity, name: str = "toxicity") -> DataFrame:
    """Add the probability that a text is toxic, from 0 to 1; a null text counts as empty.

    A column of that name is replaced; all other columns and repeated rows stay."""
    docs = docs.drop(name)

    def scored(batches):
        for batch in pieces(batches):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(batch["text"]))], [*batch.schema.names, name])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of all documents; a fifth is held out from the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0, F.lit(False))
    return with_toxicity(docs, model, "score").select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
