"""Source distances and typical words against plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from orderlens.llm import source_audit
from tests.llm.rows import frame, odd_rows

WORD = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def plain_audit(rows, min_documents, most_terms):
    docs = [(lang or "", source or "", re.findall(WORD, re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
            for _, text, lang, source, *_ in rows]
    result = []
    for lang in {doc[0] for doc in docs}:
        held, counts = Counter(), defaultdict(Counter)
        for _, source, words in (doc for doc in docs if doc[0] == lang):
            held.update(set(words))
            counts[source].update(words)
        kept = [word for word, n in held.items() if n >= min_documents]

        def shares(count):
            total = sum(count[word] for word in kept)
            return {word: 1 + 10**9 * (count[word] + 5) // (total + 5 * len(kept)) for word in kept}

        share = {source: shares(count) for source, count in counts.items()}
        whole = shares(sum(counts.values(), Counter()))
        for source, mine in share.items():
            parts = {"pair": [(-sum(abs(mine[w] - theirs[w]) for w in kept), other.encode(), other) for other, theirs in share.items() if other != source],
                     "term": [(whole[w] - mine[w], w.encode(), w) for w in kept if counts[source][w] and mine[w] > whole[w]]}
            for part, items in parts.items():
                result += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(sorted(items), 1)
                           if part == "pair" or rank <= most_terms]
    return sorted(result)


@pytest.mark.parametrize("cells", [1_000_000, 30])
def test_audit_matches_plain_counts(spark, monkeypatch, cells):
    monkeypatch.setattr(source_audit, "_CELLS", cells)
    rng = random.Random(3)
    sources = ["a", "b", "é", None, "hot", "hot", "hot"]
    words = [f"Wo{chr(97 + i // 26)}{chr(97 + i % 26)}é" for i in range(90)]
    rows = []
    for i in range(400):
        source = rng.choice(sources)
        low = len(source or "") * 9
        text = " ".join(rng.choice(words[low:low + 40]) + rng.choice(["", "1", "-x", ".\n"]) for _ in range(rng.randrange(20)))
        rows.append((i, text, rng.choice(["en", "en", None, "de"]), source, 0, "own", 1))
    rows += [(1000, "ruː", "rare", "only", 0, None, 0), (1001, None, "rare", "other", 0, None, 0)]
    found = sorted(tuple(row) for row in source_audit.audit_sources(frame(spark, rows), min_documents=9, most_terms=7).collect())
    assert found == plain_audit(rows, 9, 7)


@pytest.mark.parametrize("min_documents", [1, 2, 50])
def test_odd_rows(spark, min_documents):
    found = sorted(tuple(row) for row in source_audit.audit_sources(frame(spark, odd_rows()), min_documents).collect())
    assert found == plain_audit(odd_rows(), min_documents, 50)
    assert source_audit.audit_sources(frame(spark, []), min_documents).collect() == []


def test_languages_share_one_vocabulary(spark):
    rows = [("en", "a", "One two"), ("en", "b", "one TWO"), ("de", "a", "one two one"), ("de", "a", "one"), ("fr", "a", "two"), ("fr", "a", "")]
    found = source_audit.word_counts(spark.createDataFrame(rows, "lang string, source string, text string"), 2).collect()
    assert sorted((row["lang"], row["source"], row["word"], row["n"]) for row in found) == [
        ("de", "a", "one", 3), ("en", "a", "one", 1), ("en", "a", "two", 1), ("en", "b", "one", 1), ("en", "b", "two", 1)]
    assert len({(row["index"], row["word"]) for row in found}) == 2
