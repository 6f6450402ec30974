"""Synthetic test data: random texts and near-duplicates of them."""

import random
import re
import string

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 34",
    "\0 \N{NO-BREAK SPACE} 😀",
    "Ünï ÇÖDÉ",
    "a" * 70_000,
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


class TextGenerator(random.Random):
    """A seedable generator of random words."""

    def words(self, count, alphabet=string.ascii_lowercase):
        return [
            "".join(self.choices(alphabet, k=self.randint(3, 11))) for _ in range(count)
        ]

    def text(self, count, alphabet=string.ascii_lowercase):
        return " ".join(self.words(count, alphabet))

    def edited(self, words, num_edits):
        """Return a copy of ``words`` with random substitutions, deletions and insertions."""
        words = list(words)
        for _ in range(num_edits):
            index = self.randrange(len(words) + 1)
            num_removed, num_added = self.choice([(1, 1), (1, 0), (0, 1)])
            words[index : index + num_removed] = self.words(num_added)
        return words


def make_edge_case_corpus_tables():
    """Build small tables with nulls in every non-ID column, ties, and exact and near duplicates."""
    rng = TextGenerator(0)
    texts = [rng.text(size) for size in (2, 3, 30, 300, 3000)]
    texts = EDGE_CASE_TEXTS * 2 + texts + [f"{text} 192.0.2.17" for text in texts] * 2
    vectors = [[float(rng.randint(-2, 2)) for _ in range(3)] for _ in range(60)]
    vectors += [
        None,
        [1.0, None, 0.0],
        [float("nan"), 0.0, 1.0],
        [float("inf"), 0.0, 1.0],
    ]
    return {
        "documents": [
            (i - 3, text, rng.choice(["xx", None]), rng.choice(["a", "é", None]), None)
            for i, text in enumerate(texts)
        ],
        "labels": [(i, None, rng.choice([0, 1, None])) for i in range(40)],
        "embeddings": [
            (i - 22, v, rng.choice([1, 2, None])) for i, v in enumerate(vectors)
        ],
        "pages": [
            (i, None, html) for i, html in enumerate([*EDGE_CASE_TEXTS, "<p>a<li>b"])
        ],
    }
