"""How a row of document filters work together: what each removes alone, first, last or in vain.

Copies of a text are found with compressed tries.  Texts are dealt over the
tasks by ranges of their prefixes, which grow where many texts begin alike, so
no task gets a large share.  Each task inserts whole texts into a trie whose
terminals hold the smallest id.  What every filter says of a document then is
one bit of a small number, and all orders of the filters are worked out on the
counts of these numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import groupby, permutations
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import stage_table

WORD_BREAK = r"[ \t-\r]+"
FIRST_PREFIX, LONGER = 16, 4  # characters of the shortest prefix, and how much longer the next one is
LAST_ID = (1 << 63) - 1


class Node:
    __slots__ = ("edges", "smallest")

    def __init__(self) -> None:
        self.edges: dict[str, tuple[str, Node]] = {}
        self.smallest: tuple | None = None


class TextTrie:
    """A compressed trie: an edge holds all characters up to the next branch or the end of a text."""

    def __init__(self) -> None:
        self.root = Node()

    def insert(self, text: str, own: tuple) -> None:
        """Add a text; its terminal keeps the smallest id."""
        node, at = self.root, 0
        while at < len(text):
            label, child = node.edges.get(text[at], ("", None))
            if child is None:
                child = Node()
                node.edges[text[at]] = text[at:], child
                at = len(text)
            elif text.startswith(label, at):
                at += len(label)
            else:
                shared = common_length(label, text, at)
                branch = Node()
                branch.edges[label[shared]] = label[shared:], child
                node.edges[text[at]] = label[:shared], branch
                child, at = branch, at + shared
            node = child
        node.smallest = own if node.smallest is None else min(node.smallest, own)

    def smallest(self) -> Iterator[tuple]:
        """The smallest id of each different text, with what came with it."""
        waiting = [self.root]
        while waiting:
            node = waiting.pop()
            if node.smallest is not None:
                yield node.smallest
            waiting += [child for _, child in node.edges.values()]


def common_length(label: str, text: str, at: int) -> int:
    """How many characters of ``label`` stand in ``text`` from ``at`` on."""
    low, high = 0, len(label)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def _first_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose id is smaller than those of all equal texts that the task has seen so far."""
    seen: dict[bytes, int] = {}
    for batch in batches:
        stays = []
        for own, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            address = blake2b(text.encode(), digest_size=16).digest()
            stays.append(address not in seen or own < seen[address])
            if stays[-1]:
                seen[address] = own
        yield batch.filter(pa.array(stays, pa.bool_()))


def _trie_terminals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The smallest id of each different text, with its mark; rows come sorted by prefix, and each prefix has a trie."""

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    for _, group in groupby(rows(), key=itemgetter(0)):
        trie = TextTrie()
        for _, own, mark, text in group:
            trie.insert(text, (own, mark))
        own, marks = zip(*trie.smallest())
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(marks, pa.int64())], ["id", "mark"])


def with_adaptive_prefix(texts: DataFrame) -> DataFrame:
    """Add ``prefix``, grown until no prefix that can grow stands before more than half of a task's even share.

    At most two prefixes per task can be that heavy, so their table is small.
    """
    spark = texts.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    whole = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    length = FIRST_PREFIX
    texts = texts.withColumn("prefix", F.substring("text", 1, length))
    while True:
        size = F.when(F.length("text") > F.length("prefix"), F.length("text"))
        heavy = texts.groupBy("prefix").agg(F.sum(size).alias("size")).where(F.col("size") > whole / (2 * tasks)).select("prefix").collect()
        if not heavy:
            return texts
        length *= LONGER
        grows = F.broadcast(spark.createDataFrame([(r.prefix, True) for r in heavy], "prefix string, grows boolean"))
        prefix = F.when(F.col("grows"), F.substring("text", 1, length)).otherwise(F.col("prefix"))
        texts = texts.join(grows, "prefix", "left").withColumn("prefix", prefix).drop("grows")


def first_copies(texts: DataFrame) -> DataFrame:
    """The smallest id of each different text, from rows of ``id`` (long), ``mark`` (a hash of the text) and ``text``, none null."""
    # Copies within a task go before anything is moved, so a text of very many copies is sent once per task.
    different = texts.select("id", "text", "mark").mapInArrow(_first_seen, "id bigint, text string, mark bigint")
    different = with_adaptive_prefix(stage_table(different, "different-texts"))
    dealt = different.select("prefix", "id", "mark", "text").repartitionByRange("prefix").sortWithinPartitions("prefix")
    return dealt.mapInArrow(_trie_terminals, "id bigint, mark bigint")


def text_filters(text: Column) -> dict[str, Column]:
    """When each filter fails a text: A few words, B repeated words, C many capitals, D signs of markup."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failed_filters(
    docs: DataFrame, filters: Callable[[Column], dict[str, Column]] = text_filters, copies: str = "E", id_col: str = "doc_id",
    text_col: str = "text", part_col: str = "lang",
) -> DataFrame:
    """Which filters fail each document: ``id``, ``part`` and ``fails``, the letters of its failing filters.

    ``copies`` is the letter of the filter that fails a text if a document
    with a smaller id has the same one.  A null text is empty, a null part the
    empty string, and a null id larger than all others.  Rows stay as many as
    they are; those that repeat id and text all count as first.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(LAST_ID)).alias("id"), text.alias("text"), F.col(part_col).alias("part"))
    rows = rows.withColumn("mark", F.xxhash64("text"))
    letters = F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in filters(F.col("text")).items()))
    judged = rows.select("id", "mark", F.coalesce("part", F.lit("")).alias("part"), letters.alias("fails"))
    first = first_copies(rows).withColumn("first", F.lit(True))
    fails = F.when(F.col("first"), F.col("fails")).otherwise(F.concat("fails", F.lit(copies)))
    return judged.join(first, ["id", "mark"], "left").select("id", "part", fails.alias("fails"))


def filter_interactions(judged: DataFrame, filters: str, good: Column, toxic: Column) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, per part.

    ``judged`` has ``part`` and ``fails`` (the letters of the failing filters);
    ``good`` and ``toxic`` mark documents whose loss is counted apart.  Every
    part gets a row per order and step, zeros included.  An empty table gives
    no rows.
    """
    # From here on there is one row per part and set of failing filters.
    sets = judged.groupBy("part", "fails").agg(F.count("*").alias("n"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))
    orders = F.lit(["".join(order) for order in permutations(filters)])
    steps = sets.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    steps = steps.withColumn("filter", own).withColumn("fails_own", F.contains("fails", own))
    steps = steps.withColumn("gone", F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails"))
    removed = F.col("fails_own") & ~F.col("gone")

    def total(of: str, when: Column) -> Column:
        return F.sum(F.when(when, F.col(of)).otherwise(0)).cast("bigint")

    counts = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total("n", ~F.col("fails_own") & ~F.col("gone")).alias("kept"),
        total("n", removed).alias("removed"),
        total("n", F.col("fails_own") & F.col("gone")).alias("redundant"),
        total("n", F.col("fails") == F.col("filter")).alias("unique_fails"),
        total("good", removed).alias("good_lost"),
        total("toxic", removed).alias("toxic_lost"),
    )
    everywhere = Window.partitionBy("part", "filter")
    return counts.withColumn("shapley", F.sum("removed").over(everywhere)).drop("filter")
