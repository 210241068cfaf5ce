"""Small test corpora. All text is synthetic."""

import hashlib
import random
import re
import string

import pyarrow as pa

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = [
    "_id",
    "_digest",
    "data",
    "size",
    "words",
    "score",
    "kept",
    "n_tokens",
    "n_lines",
    "_dropped",
]
CONFLICTING_COLUMNS += [
    "n_words",
    "hit_words",
    "_terms",
    "label",
    "key",
    "row",
    "position",
    "nearest",
    "with.dot",
]


def documents(spark, rows, add_conflicting=True, **columns):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` tuples or plain texts, whose index becomes the ID."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    arrays = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
            if add_conflicting
        },
        **{name: pa.array(values, pa.string()) for name, values in columns.items()},
    }
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def split_words(text):
    return re.findall(f"[^{ASCII_WHITESPACE}]+", (text or "").translate(ASCII_LOWER))


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


class RandomTextGenerator(random.Random):
    """Generate reproducible random text from a seed."""

    def words(self, count, alphabet="abcdefghijklmnoé"):
        return [
            "".join(self.choices(alphabet, k=self.randint(2, 9))) for _ in range(count)
        ]

    def text(self, count, alphabet="abcdefghijklmnoé"):
        return " ".join(self.words(count, alphabet))

    def edited(self, text, n_edits):
        words = text.split()
        for index in self.sample(range(len(words)), n_edits):
            words[index] = self.text(1)
        return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "\n",
    "\t\r\n\x0b\x0c",
    "a",
    "A",
    "É é",
    "x y \x00 \x1c\x85",
    "😀" * 300,
    "z" * 5000,
]
