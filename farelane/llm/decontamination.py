"""Find benchmark items that leaked into documents, also with small edits.

A copy with at most k edits holds at least one of the item's k + 1 parts
unchanged. An automaton finds all parts in one pass over a text, and at each
hit Myers' bit-parallel algorithm gives the edit distance, first of the parts
next to it, which rules out most hits, and then of the whole item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.texts import slices

#: One edit is allowed for so many characters of an item.
CHARS_PER_EDIT = 12
#: Shorter items (in plain characters) are too common to count as leaks.
MIN_CHARS = 40
#: Characters of items that are searched for in one pass over the documents.
BLOCK_CHARS = 16 << 20

_BREAKS = re.compile(r"[\W_]+")


def plain(text: str) -> str:
    """Lower-case words with one space between them."""
    return _BREAKS.sub(" ", text.lower()).strip()


def parts(item: str) -> list[tuple[int, str]]:
    """One part more than edits allowed, with their places in the item."""
    n = len(item) // CHARS_PER_EDIT + 1
    cuts = [i * len(item) // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


@lru_cache(maxsize=1 << 16)
def runs_around(part: int, n: int) -> list[tuple[int, int]]:
    """Runs of parts that hold a part, each twice as long as the one before; the whole item is left out.

    If m parts together have fewer than m edits, so has one of their halves.
    A copy is therefore found from at least one part whose runs all have
    fewer edits than parts.
    """
    first, last, runs = 0, n, []
    while last - first > 1:
        runs.append((first, last))
        middle = (first + last) // 2
        first, last = (first, middle) if part < middle else (middle, last)
    return runs[:0:-1]


def closest(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of the item to any stretch of the text, and where the first such stretch ends."""
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = defaultdict(int)
    for i, sign in enumerate(item):
        places[sign] |= 1 << i
    more, less, distance = full, 0, len(item)
    best = (distance, 0)
    for end, sign in enumerate(text, 1):
        equal = places.get(sign, 0)
        diagonal = (((equal & more) + more) ^ more) | equal | less
        up, down = less | ~(diagonal | more) & full, more & diagonal
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        more, less = down | ~(diagonal | up) & full, up & diagonal
        if distance < best[0]:
            best = (distance, end)
    return best


class Items:
    """Items to search for, with an automaton of their parts."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        owners = defaultdict(list)
        for i, (_, item) in enumerate(items):
            for number, (_, part) in enumerate(parts(item)):
                owners[part].append((i, number))
        self.automaton = ahocorasick.Automaton()
        for part, at in owners.items():
            self.automaton.add_word(part, (len(part), at))
        self.automaton.make_automaton()

    def _likely(self, item: str, number: int, text: str, begin: int) -> bool:
        """Whether the parts around an exact one have few enough edits for the item to begin near `begin`."""
        n = len(item) // CHARS_PER_EDIT + 1
        for first, last in runs_around(number, n):
            a, b, edits = first * len(item) // n, last * len(item) // n, last - first - 1
            if closest(item[a:b], text[max(0, begin + a - edits) : max(0, begin + b + edits)])[0] > edits:
                return False
        return True

    def leaks(self, text: str) -> dict[int, tuple[int, int, int]]:
        """item_id to (edits, start, end) of its closest copy, in plain characters."""
        if not self.items:
            return {}
        text, tried, found = plain(text), defaultdict(list), {}
        for last, (length, owners) in self.automaton.iter(text):
            for i, number in owners:
                key, item = self.items[i]
                edits = len(item) // CHARS_PER_EDIT
                begin = last + 1 - length - number * len(item) // (edits + 1)
                if found.get(key, (1,))[0] == 0 or any(a <= begin <= b for a, b in tried[i][-1:]):
                    continue
                if not self._likely(item, number, text, begin):
                    continue
                tried[i].append((begin, begin + edits))
                low = max(0, begin - edits)
                distance, end = closest(item, text[low : begin + len(item) + 3 * edits])
                if distance <= edits and distance < found.get(key, (edits + 1,))[0]:
                    found[key] = (distance, max(0, low + end - len(item)), low + end)
        return found


def leaked_items(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item: str = "text") -> DataFrame:
    """doc_id, item_id, edits, start and end of the closest copy of each item found in a document.

    Texts are compared as lower-case words; places count their characters.
    Items under MIN_CHARS characters and null texts match nothing; repeated
    documents are each reported. The items are taken in blocks of bounded
    size, and each block is searched for in all documents.
    """

    def search(items: list[tuple[int, str]]) -> DataFrame:
        sent = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = _automaton(sent)
            for batch in batches:
                texts = (text for part in slices(batch.column(1)) for text in part.to_pylist())
                rows = [(key, leak, *place) for key, text in zip(batch.column(0).to_pylist(), texts, strict=True) for leak, place in wanted.leaks(text).items()]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item_id", "edits", "start", "end"])

        return docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).mapInArrow(run, "doc_id long, item_id long, edits long, start long, end long")

    blocks, size = [[]], 0
    for row in benchmark.select(F.col(f"`{item_id}`").cast("long"), F.col(f"`{item}`")).toLocalIterator():
        sought = plain(row[1] or "")
        if len(sought) < MIN_CHARS:
            continue
        if size + len(sought) > BLOCK_CHARS and blocks[-1]:
            blocks.append([])
            size = 0
        blocks[-1].append((row[0], sought))
        size += len(sought)
    found = search(blocks[0])
    for block in blocks[1:]:
        found = found.unionByName(search(block))
    return found


@lru_cache(maxsize=1)
def _automaton(sent) -> Items:
    return Items(sent.value)
