"""Document fingerprints that tell not only whether texts differ but where.

A text is a tree: sections of paragraphs of phrases.  A paragraph is a line, a phrase a few words
of it, and a section ends at a blank line or after a paragraph whose own hash says so, so an edit
moves no boundary elsewhere.  Each node's hash covers the hashes below it.  Equal roots mean
equal texts; otherwise only the differing branches are compared.

A fingerprint is written as ``root|section/paragraph:phrases/paragraph:phrases|section...`` in hex.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType
from xxhash import xxh3_64_hexdigest as hash64

#: A phrase ends at a line's end or with a word that ends in d, l, r, t or an ASCII character that
#: isn't a small letter; where no word ends in 120 characters, there.
PHRASE = re.compile(r"[^\n]{0,119}?(?:[^a-ce-km-qsu-z\n\x80-\U0010FFFF]\x20|\n|\Z)|[^\n]{120}")
#: Hex digits of the hash of a phrase, a paragraph or section, and the root.
LEAF, NODE = 8, 16


def fingerprint(text: str | None) -> str:
    """The fingerprint of one text; null is the empty text."""
    text = text or ""
    sections, section, paragraph = [], [], []

    def end_paragraph():
        leaves = "".join(paragraph)
        section.append(f"{hash64(leaves)[:LEAF]}:{leaves}")
        paragraph.clear()

    def end_section():
        nodes = "/".join(section)
        sections.append(f"{hash64(nodes)[:LEAF]}/{nodes}")
        section.clear()

    for phrase in PHRASE.findall(text):
        if phrase:
            paragraph.append(hash64(phrase)[:LEAF])
            if phrase[-1] == "\n":
                end_paragraph()
                if phrase == "\n" or section[-1][0] in "0123":
                    end_section()
    if paragraph:
        end_paragraph()
    if section:
        end_section()
    return "|".join([hash64(text), *sections])


def _phrases(paragraph: str) -> list[str]:
    leaves = paragraph.partition(":")[2]
    return [leaves[i:i + LEAF] for i in range(0, len(leaves), LEAF)]


def differences(one: str, other: str) -> tuple[list[str], list[str], int]:
    """Phrases of each fingerprint that the other lacks, and how many they share.

    Sections and paragraphs with a twin in the other text are counted without a look inside.
    """
    shared, sides = 0, ([one], [other])
    for level in ("|", "/"):
        # the first part of a node is its own hash
        parts = [Counter(x for node in side for x in node.split(level)[1:]) for side in sides]
        same = parts[0] & parts[1]
        shared += sum(n * x.count(":") and n * sum(len(_phrases(p)) for p in x.split("/") if ":" in p) for x, n in same.items())
        sides = tuple(list((own - same).elements()) for own in parts)
    left = [Counter(x for p in side for x in _phrases(p)) for side in sides]
    same = left[0] & left[1]
    return [*(left[0] - same).elements()], [*(left[1] - same).elements()], shared + same.total()


def likeness(one: str, other: str) -> float:
    """1 for equal texts, else the share of phrases that both have, from 0 to 1."""
    if one[:NODE] == other[:NODE]:
        return 1.0
    only_one, only_other, shared = differences(one, other)
    return 2 * shared / (len(only_one) + len(only_other) + 2 * shared)


def fingerprinted(rows: DataFrame, texts: list[str], near: dict[str, tuple[str, str]]) -> DataFrame:
    """Put fingerprints in place of the columns ``texts``, and add how alike two of them are.

    ``near`` names each added column and the two text columns that it compares.  Null texts count as
    empty; other columns are kept.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = {c: [fingerprint(t) for t in part.column(c).to_pylist()] for c in texts}
                columns = [pa.array(found[c], pa.string()) if c in found else part.column(c) for c in part.schema.names]
                columns += [pa.array(map(likeness, found[a], found[b]), pa.float64()) for a, b in near.values()]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, *near])

    kind = StructType([*rows.schema.fields, *(StructField(name, DoubleType()) for name in near)])
    return rows.mapInArrow(work, kind)
