"""Language identification by unigrams of word pieces, over all ways to cut a word.

Each language has a probability for every piece of a fixed public vocabulary. A word may be cut
into pieces in many ways; its probability is the sum over all of them, which a forward pass finds
without listing them. The probabilities are fitted to labelled text by expectation maximisation
over the same lattice of cuts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harvestframe.llm.common import worker_state

LETTERS = re.compile(r"[^\W\d_]+")
#: Stands before each word, as in the vocabulary.
START = "▁"
#: Longer runs of letters are scored in parts, so that no probability underflows.
LONGEST_WORD = 24
UNKNOWN = "und"

#: About so many documents of each language are learned from, chosen by a hash.
SAMPLE_DOCUMENTS = 1_500
ROUNDS = 4
#: Added to each piece's count.
SMOOTHING = 0.1
#: Words that a worker remembers the scores of.
REMEMBERED = 500_000


def read_vocabulary(path: str) -> list[str]:
    """The letter pieces of a SentencePiece model, in lower case, in its order."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(i).lower() for i in range(model.get_piece_size()))
    return [*dict.fromkeys(p for p in pieces if LETTERS.fullmatch(p.removeprefix(START) or "a"))]


def words_of(text: str) -> list[str]:
    """The runs of letters, in lower case, long ones in parts."""
    words = LETTERS.findall(text.lower())
    if not all(map(str.isalpha, words)):  # signs such as fractions count as neither digits nor letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if any(len(w) > LONGEST_WORD for w in words):
        return [w[i:i + LONGEST_WORD] for w in words for i in range(0, len(w), LONGEST_WORD)]
    return words


def lattices(words: list[str], index: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words of each length: their positions, and ids[word, start, piece length - 1].

    Ids count from 2. A letter that the vocabulary lacks has id 1; other strings have id 0.
    """
    lengths = np.array([len(w) for w in words])
    get, longest_piece = index.get, max(map(len, index), default=1)
    for n in np.unique(lengths):
        where = np.flatnonzero(lengths == n)
        for part in np.array_split(where, -(-len(where) // 20_000)):
            size = int(n) + 1
            longest = min(longest_piece, size)
            spans = [(i, min(i + k, size) if i + k <= size else i) for i in range(size)
                     for k in range(1, longest + 1)]
            ids = np.array([get(w[a:b], 0) for w in (START + words[p] for p in part.tolist())
                            for a, b in spans], np.int32).reshape(len(part), size, longest)
            single = ids[:, :, 0]
            single[single == 0] = 1
            yield part, ids


def forward(ids: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """sums[word, end, language]: the probability of all cuts of the word up to ``end``."""
    n, size, longest = ids.shape
    sums = np.zeros((n, size + 1, pieces.shape[1]))
    sums[:, 0] = 1
    for end in range(1, size + 1):
        for k in range(1, min(longest, end) + 1):
            sums[:, end] += sums[:, end - k] * pieces[ids[:, end - k, k - 1]]
    return sums


def fit_pieces(words: list[str], counts: np.ndarray, index: dict[str, int],
               rounds: int = ROUNDS) -> np.ndarray:
    """The probabilities of all pieces in one language, from its words and their counts."""
    size = len(index) + 2
    prob = np.full(size, 1 / size)
    prob[0] = 0
    own = list(lattices(words, index))
    for _ in range(rounds):
        expected = np.full(size, SMOOTHING)
        for part, ids in own:
            sums = forward(ids, prob[:, None])[:, :, 0]
            n, length, longest = ids.shape
            after = np.zeros((n, length + 1))
            after[:, length] = counts[part] / sums[:, length]
            for start in range(length - 1, -1, -1):
                for k in range(1, min(longest, length - start) + 1):
                    piece = ids[:, start, k - 1]
                    through = prob[piece] * after[:, start + k]
                    after[:, start] += through
                    expected += np.bincount(piece, through * sums[:, start], size)
        expected[0] = 0
        prob = expected / expected.sum()
    return prob


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is in the fifth that is never learned from. A null id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn(labelled: DataFrame, vocabulary: list[str],
          sample_documents: int = SAMPLE_DOCUMENTS) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (text and lang), and each piece's probability in each.

    What reaches the driver is one number for each language and piece.
    """
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1e6
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not totals:
        return [], np.zeros((len(vocabulary) + 2, 0))
    share = F.create_map(*[F.lit(x) for lang, n in totals.items()
                           for x in (lang, sample_documents / n)])
    index = {p: i + 2 for i, p in enumerate(vocabulary)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in words_of(t))
                yield pd.DataFrame({"lang": lang, "word": [*words], "n": [*words.values()]})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        prob = fit_pieces(rows["word"].tolist(), rows["n"].to_numpy(float), index)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "prob": [prob]})

    fitted = (labelled.where(F.col("text").isNotNull() & (draw < share[F.col("lang")]))
              .mapInPandas(count, "lang string, word string, n long")
              .groupBy("lang", "word").agg(F.sum("n").alias("n"))
              .groupBy("lang").applyInPandas(fit, "lang string, prob array<double>"))
    model = {r["lang"]: r["prob"] for r in fitted.collect()}
    langs = sorted(model)
    return langs, np.array([model[x] for x in langs]).reshape(len(langs), -1).T


def predict(documents: DataFrame, vocabulary: list[str], langs: list[str],
            pieces: np.ndarray) -> DataFrame:
    """``documents`` with a struct column ``language`` of ``lang`` and ``score``.

    ``score`` is the language's share of the probability of the whole text. A text that is null or
    has no letter is ``und`` with score 0, as is every text if no language was learned. Ties go to
    the first language by name. Other columns pass through.
    """
    index = {p: i + 2 for i, p in enumerate(vocabulary)}
    tag = hash(pieces.tobytes())

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        state = worker_state(f"language {tag}", lambda: [{}, np.zeros((0, len(langs)))])

        def scored(texts: list[list[str]]) -> None:
            new = [*{w for t in texts for w in t if w not in state[0]}]
            if len(state[0]) + len(new) > REMEMBERED:
                state[:] = [{}, np.zeros((0, len(langs)))]
                new = [*{w for t in texts for w in t}]
            scores = np.zeros((len(new), len(langs)))
            for part, ids in lattices(new, index):
                scores[part] = np.log(forward(ids, pieces)[:, -1])
            start = len(state[0])
            state[0].update(zip(new, range(start, start + len(new)), strict=True))
            state[1] = np.concatenate([state[1], scores])

        for batch in batches:
            rows = []
            for i in range(0, len(batch), 1_000):
                texts = [words_of(t) if t else [] for t in batch.iloc[i:i + 1_000]]
                if langs:
                    scored(texts)
                known, table = state
                for words in texts:
                    if not words or not langs:
                        rows.append((UNKNOWN, 0.0))
                        continue
                    total = table[np.fromiter(map(known.__getitem__, words), np.int64, len(words))]
                    total = total.sum(0)
                    share = np.exp(total - total.max())
                    best = int(share.argmax())
                    rows.append((langs[best], float(share[best] / share.sum())))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return documents.withColumn("language", identify(F.col("text")))


def identify_languages(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score for each document.

    Learns from the documents that are not held out and have a language, and predicts all of them
    from their text alone.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    known = documents.where(~is_held_out() & F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    langs, pieces = learn(known.select("text", "lang"), vocabulary)
    return predict(documents.select("doc_id", "text"), vocabulary, langs, pieces).select(
        "doc_id", is_held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"))
