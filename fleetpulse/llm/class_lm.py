"""Scoring texts with a class-based bigram model.

    P(word | previous word) = P(class | previous class) * P(word | class)

Exchange clustering finds the classes of the most frequent words from how
often they follow each other. Every other frequent word then joins the class
that its neighbours speak for most, by the same measure. All remaining words,
the unseen included, form the rare class. Counts come from the whole training
corpus: the model that tasks hold has a fixed size, and counts of rare words
reach the texts by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import lower_ascii, row_keys, words
from fleetpulse.session import checkpoint_root

END = ""                    # follows the last word of a text and comes before the first
FREQUENT_WORDS = 150_000    # that tasks hold with count and class
CLUSTERED_WORDS = 500
CLASSES = 32
WORDS_AT_ONCE = 250         # that join their classes in one step of a task
SMOOTHING = 50.0            # imagined class bigrams per class, spread like single classes


def split_words(text: str | None) -> list[bytes]:
    """Words in lower case; only ASCII letters and white space count, as bytes methods do."""
    return (text or "").encode("utf-8", "replace").lower().split()


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over the column text, the end of each text included."""
    tokens = F.concat(words(lower_ascii(F.col("text"))), F.array(F.lit(END)))
    return texts.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The words above a count that at most ``most`` words reach.

    The count is found from a histogram in steps of a sixteenth of a doubling,
    so no task has to send its own candidates to the driver.
    """
    step = F.floor(F.log2("n") * 16)
    total, least = 0, 0
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        total += row["count"]
        if total > most:
            least = row["step"] + 1
            break
    return counts.where(step >= least)


def follow_counts(texts: DataFrame, item_of: dict[bytes, int], n_items: int) -> np.ndarray:
    """How often item j follows item i in the texts; words without an item are the last one."""
    shared = texts.sparkSession.sparkContext.broadcast(item_of)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        item, rest = shared.value.get, n_items - 1
        end = item(END.encode(), rest)
        total = np.zeros(n_items * n_items, np.int64)
        for frame in frames:
            for text in frame["text"]:
                items = np.array([end, *[item(w, rest) for w in split_words(text)], end])
                np.add.at(total, items[:-1] * n_items + items[1:], 1)
        pairs = np.flatnonzero(total)
        yield pd.DataFrame({"pair": pairs, "n": total[pairs]})

    found = texts.select("text").mapInPandas(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    matrix = np.zeros(n_items * n_items)
    matrix[found["pair"].to_numpy(int)] = found["n"]
    return matrix.reshape(n_items, n_items)


def plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_clusters(follows: np.ndarray, start: np.ndarray, movable: int, classes: int, rounds: int = 10) -> np.ndarray:
    """Classes of items after moving each of the first ``movable`` to the best of ``classes`` until none gains.

    A move is judged by the likelihood of the class bigrams, whose only parts
    that change are the rows and columns of the two classes.
    """
    h = plogp
    of, n = start.copy(), int(start.max()) + 1
    member = np.eye(n)[of]
    table = member.T @ follows @ member
    for _ in range(rounds):
        moved = 0
        for w in range(movable):
            after = follows[w] @ member
            before = follows[:, w] @ member
            own = follows[w, w]
            after[of[w]] -= own
            before[of[w]] -= own
            old = of[w]
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table[:classes], table[:, :classes].T
            k = np.arange(classes)
            corner = table[k, k]
            gain = (h(rows + after) - h(rows)).sum(axis=1) + (h(columns + before) - h(columns)).sum(axis=1)
            gain += h(corner + after[k] + before[k] + own) - h(corner + after[k]) - h(corner + before[k]) + h(corner)
            out, into = rows.sum(axis=1), columns.sum(axis=1)
            gain -= h(out + after.sum() + own) - h(out) + h(into + before.sum() + own) - h(into)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-9:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            member[w, old], member[w, new] = 0, 1
            of[w] = new
            moved += new != old
        if not moved:
            break
    return of


def best_classes(table: np.ndarray, classes: int, old: np.ndarray, after: np.ndarray, before: np.ndarray,
                 own: np.ndarray) -> np.ndarray:
    """The best of the first ``classes`` for each of several words that now are in other classes.

    ``after`` and ``before`` have a row per word: how often each class follows
    it and comes before it, apart from the word itself (``own``). Each word is
    judged as if it alone moved.
    """
    h, k = plogp, np.arange(classes)
    gain = np.zeros((len(old), classes))
    for side, near, far in ((table, after, before), (table.T, before, after)):
        word, other = np.nonzero(near)
        cells = side[:classes, other].T - (other == old[word])[:, None] * far[word, :classes]
        np.add.at(gain, word, h(cells + near[word, other][:, None]) - h(cells))
        total = side[:classes].sum(axis=1)
        gain -= h(total + (near.sum(axis=1) + own)[:, None]) - h(total)
        gain[:, total == 0] = -np.inf           # an empty class would draw all words at once
    corner, a, b = table[k, k], after[:, :classes], before[:, :classes]
    gain += h(corner + a + b + own[:, None]) - h(corner + a) - h(corner + b) + h(corner)
    return gain.argmax(axis=1)


def join_classes(texts: DataFrame, position: dict[bytes, int], class_of: np.ndarray, table: np.ndarray, first: int,
                 classes: int) -> np.ndarray:
    """Classes of the words from position ``first`` up to the end of texts, from the classes of their neighbours."""
    n, rare = len(table), len(class_of) - 1
    end, width = position[END.encode()], 2 * n + 1
    groups = (end - first) // WORDS_AT_ONCE + 1
    shared = texts.sparkSession.sparkContext.broadcast((position, class_of, table))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        position, class_of, _ = shared.value
        total = np.zeros((end - first) * width, np.uint32)
        for frame in frames:
            at = np.array([end, *(position.get(w, rare) for text in frame["text"] for w in [*split_words(text), b""])])
            of, same = class_of[at], at[:-1] == at[1:]
            for word, near in ((at[:-1], np.where(same, 2 * n, of[1:])), (at[1:], np.where(same, -1, n + of[:-1]))):
                counted = (word >= first) & (word < end) & (near >= 0)
                np.add.at(total, (word[counted] - first) * width + near[counted], 1)
        found = np.flatnonzero(total)
        for cells in np.array_split(found, len(found) // 500_000 + 1):
            word = cells // width
            yield pd.DataFrame({"part": word % groups, "word": word, "near": cells % width, "n": total[cells].astype(np.int64)})

    def choose(frame: pd.DataFrame) -> pd.DataFrame:
        _, class_of, table = shared.value
        words, row = np.unique(frame["word"].to_numpy(), return_inverse=True)
        near = np.zeros((len(words), width))
        near[row, frame["near"]] = frame["n"]
        best = best_classes(table, classes, class_of[words + first], near[:, :n], near[:, n:-1], near[:, -1])
        return pd.DataFrame({"word": words, "class": best})

    counts = texts.select("text").mapInPandas(count, "part int, word int, near int, n bigint").repartition("part") \
        .groupBy("part", "word", "near").agg(F.sum("n").alias("n"))
    found = counts.groupBy("part").applyInPandas(choose, "word int, class int").toPandas()
    joined = np.zeros(end - first, int)
    joined[found["word"].to_numpy(int)] = found["class"]
    return joined


@dataclass
class ClassModel:
    """What tasks need to score texts, apart from the counts of rare words."""

    words: dict[bytes, int]     # position of each frequent word in the arrays
    count: np.ndarray
    class_of: np.ndarray        # one longer than count: the last is the rare class
    emission: np.ndarray        # log10 P(word | class)
    transition: np.ndarray      # log10 P(class | previous class)
    tokens: int
    vocabulary: int
    rare_tokens: int
    rare_words: int
    discount: float

    def rare_emission(self, n: Column) -> Column:
        """log10 P(word | rare class); null is the one symbol for all unseen words."""
        unseen = self.discount * self.rare_words + 1
        return F.log10(F.coalesce(n - self.discount, F.lit(unseen)) / (self.rare_tokens + 1))


def train(texts: DataFrame, counts: DataFrame, frequent: int = FREQUENT_WORDS, clustered: int = CLUSTERED_WORDS,
          classes: int = CLASSES) -> ClassModel:
    """The model from the training texts and their ``word_counts``."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words"),
                       F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).first()
    head = most_frequent(counts.where((F.col("n") > 1) & (F.col("word") != END)), frequent).toPandas() \
        .sort_values(["n", "word"], ascending=[False, True])
    ends = counts.where(F.col("word") == END).toPandas()
    head = pd.concat([head, ends if len(ends) else pd.DataFrame({"word": [END], "n": [0]})], ignore_index=True)
    n = head["n"].to_numpy(np.int64)
    position = {w.encode("utf-8", "replace"): i for i, w in enumerate(head["word"])}

    # items: clustered words, then bands of similar frequency until their words join a class, then the end, then all rare words
    clustered = min(clustered, len(n) - 1)
    band = np.log2(np.maximum(n, 1)).astype(int)
    item = np.where(np.arange(len(n)) < clustered, np.arange(len(n)), clustered + band)
    item[-1] = n_items = clustered + int(band.max()) + 1
    item = np.append(item, n_items + 1)
    follows = follow_counts(texts, {w: int(item[i]) for w, i in position.items()}, n_items + 2)
    start = np.concatenate([np.arange(clustered) % classes, classes + np.arange(n_items + 2 - clustered)])
    of = exchange_clusters(follows, start, clustered, classes)
    member = np.eye(int(start.max()) + 1)[of]
    joined = join_classes(texts, position, of[item], member.T @ follows @ member, clustered, classes)
    class_of = np.concatenate([of[:clustered], joined, [classes, classes + 1]])

    table = follow_counts(texts, {w: int(class_of[i]) for w, i in position.items()}, classes + 2)
    share = table.sum(axis=0)
    share[class_of[-1]] += 1                    # an unseen word is possible after any training corpus
    share /= share.sum()
    smoothed = (table + SMOOTHING * share) / (table.sum(axis=1, keepdims=True) + SMOOTHING)
    in_class = np.bincount(class_of[:-1], weights=n)[class_of[:-1]]
    return ClassModel(
        words=position, count=n, class_of=class_of,
        emission=np.log10(np.maximum(n, 1) / np.maximum(in_class, 1)),
        transition=np.log10(np.maximum(smoothed, 1e-300)),
        tokens=total["tokens"], vocabulary=total["words"], rare_tokens=total["tokens"] - int(n.sum()),
        rare_words=total["words"] - int((n > 0).sum()),
        discount=total["once"] / max(1, total["once"] + 2 * total["twice"]) if total["twice"] else 0.5)


PARTS = ("key_a bigint, key_b bigint, doc_id bigint, held_out boolean, word string, times bigint, "
         "n_tokens bigint, n_known bigint, base double, score double")


def score_frequent(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Per text one row of sums over everything but rare words, and one per distinct rare word with its count."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        m = shared.value
        position, rare = m.words.get, len(m.count)
        end = position(END.encode())
        base = np.append(np.log10((m.count + 1) / (m.tokens + m.vocabulary + 1)), 0.0)
        known, emission = np.append(m.count > 0, False), np.append(m.emission, 0.0)

        def rows(frame: pd.DataFrame) -> Iterator[tuple]:
            for a, b, row_id, held_out, text in zip(*(frame[c] for c in ("key_a", "key_b", "doc_id", "held_out", "text"))):
                tokens = split_words(text)
                at = np.array([*[position(w, rare) for w in tokens], end])
                classes = m.class_of[np.append(end, at)]
                total = m.transition[classes[:-1], classes[1:]].sum() + emission[at].sum()
                # no word holds a space, so this one joins nothing and spreads evenly
                yield a, b, row_id, held_out, f" {a}", 0, len(at), int(known[at].sum()), base[at].sum(), total
                for word, times in Counter(tokens[i] for i in np.flatnonzero(at[:-1] == rare)).items():
                    yield a, b, None, None, word.decode("utf-8", "replace"), times, None, 0, 0.0, 0.0

        for frame in frames:
            for start in range(0, len(frame), 500):
                out = pd.DataFrame(rows(frame.iloc[start:start + 500]), columns=[p.split()[0] for p in PARTS.split(", ")])
                yield out.astype({"doc_id": "Int64", "n_tokens": "Int64", "held_out": "boolean"})

    return docs.mapInPandas(score, PARTS)


def score_texts(docs: DataFrame, held_out: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
                **options) -> DataFrame:
    """One row per input row with its log10 probability, learned from the rows that aren't ``held_out``.

    Columns: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. ``base_score`` comes from single words with one added to each
    count. Both models treat all unseen words as one symbol. Null texts count
    as empty, and an empty text still has its end; rows whose ``held_out`` is
    null are learned from. With nothing to learn from, the base score is zero.
    Repeated rows are learned from and scored each; an empty table gives an
    empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    out = F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), out.alias("held_out"), text.alias("text"),
                       *row_keys(F.col(id_col), text))
    training = rows.where(~F.col("held_out")).select("text")
    counts = word_counts(training).checkpoint()
    model = train(training, counts, **options)

    times = F.col("times")
    joined = score_frequent(rows, model).join(counts, "word", "left")
    parts = joined.select(
        "key_a", "key_b", "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.when(F.col("n").isNotNull(), times).otherwise(0)).alias("n_known"),
        (F.col("base") + times * F.log10((F.coalesce("n", F.lit(0)) + 1) / (model.tokens + model.vocabulary + 1))).alias("base"),
        (F.col("score") + times * model.rare_emission(F.col("n"))).alias("score"))
    # rows that repeat in the input share their keys: add up, divide and repeat
    sums = parts.groupBy("key_a", "key_b").agg(
        F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.count("n_tokens").alias("rows"),
        *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base", "score")])
    whole = lambda c: (F.col(c) / F.col("rows")).cast("long").alias(c)
    return sums.select(
        "doc_id", "held_out", whole("n_tokens"), whole("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows")).alias("base_score"), (F.col("score") / F.col("rows")).alias("score"),
        F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("col")
