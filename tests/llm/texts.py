"""Plain-Python statements of text rules, and made-up rows, for the tests."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def word_list(text):
    return WORD.findall(lower(text or ""))


def shingle_set(text, size=5):
    found = word_list(text)
    if not found:
        return set()
    return {tuple(found[i:i + size]) for i in range(max(1, len(found) - size + 1))}


def components(ids, pairs):
    """Smallest reachable id for each id."""
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in pairs:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {i: top(i) for i in ids}


#: Made up for the tests: null, empty, blank, short, repeated and very long texts.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "One two　three", "a b c d e", "A B C D E",
             "é ß 漢字 🙂 x", "word " * 50_000, "x" * 200_000, "one\ntwo\n\nthree\r\n"]


def odd_documents(spark):
    """The odd texts with columns whose names may clash with work columns."""
    rows = [(i, t, i, "x", 0) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long, band string, component long")
