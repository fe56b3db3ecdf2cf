"""Small documents that the tests make up, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, hash long"


def sentence(seed: int, words: int, stem: str = "w") -> str:
    chosen = random.Random(seed)
    return " ".join(f"{stem}{chosen.randrange(400)}" for _ in range(words))


def odd_rows() -> list[tuple]:
    """Null, empty, blank and very long texts, null ids, a repeated row, and extra columns with names the operators use."""
    texts = {1: None, 2: "", 3: " \n\t ", 4: "?!", 5: "word", 6: "ÀÉ ñandú", 7: sentence(1, 20_000)}
    rows = [(i, text, "en", "a", 0, "own", 7) for i, text in texts.items()]
    return [*rows, (8, "two words", None, None, None, None, None), (8, "two words", None, None, None, None, None), (None, sentence(2, 30), "en", "a", 0, "own", 7)]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
