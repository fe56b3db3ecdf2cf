"""Near duplicates, repeated lines, benchmark passages and license notices."""

import random
import re

from pyspark.sql import functions as F

from orderlens.llm import decontamination, license_scan, line_dedup, near_duplicates
from tests.llm.rows import frame, odd_rows, sentence


def shingles(text, length=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    runs = [tuple(words[i:i + length]) for i in range(len(words) - length + 1)]
    return set(runs) if len(words) >= length else {tuple(words)} if words else set()


def test_groups_match_all_pairs(spark):
    chosen, rows = random.Random(3), []
    for group in range(25):
        words = sentence(group, 120).split()
        for copy in range(6):
            changed = list(words)
            for _ in range(chosen.choice((0, 1, 2, 5))):
                changed[chosen.randrange(len(changed))] = f"new{chosen.random()}"
            rows.append((group * 10 + copy + 100, " ".join(changed), "en", "a", 0, None, 0))
    rows = [*odd_rows(), *rows]
    sets = {row[0]: shingles(row[1]) for row in rows if row[0] is not None}
    smallest = {i: i for i in sets}
    for _ in range(10):
        for a, one in sets.items():
            for b, two in sets.items():
                if one and two and 100 * len(one & two) >= 85 * len(one | two):
                    smallest[a] = min(smallest[a], smallest[b])
    found = near_duplicates.group_near_duplicates(frame(spark, rows), shingle_words=3, percent=85).collect()
    assert len(found) == len(rows)
    for row in found:
        if row["doc_id"] is None:
            assert row["component_id"] is None and row["kept"]
        else:
            assert (row["component_id"], row["n_shingles"]) == (smallest[row["doc_id"]], len(sets[row["doc_id"]]))


def test_sets_are_made_for_wanted_ids_alone(spark):
    rows = spark.createDataFrame([(i, sentence(i, 9)) for i in range(40)] + [(None, "no id at all")], "id long, text string")
    found = near_duplicates._sets_of(rows, rows.where("id % 8 = 3").select(F.col("id").alias("centre")), 3).collect()
    assert {row["id"]: len(row["shingles"]) for row in found} == {i: 7 for i in range(3, 40, 8)}


def test_members_that_miss_the_centre_are_linked(spark):
    """Most pairs of these copies lie just under the threshold, so few are close to the centre of a bucket."""
    chosen, words, texts = random.Random(8), sentence(50, 100).split(), {}
    for copy in range(150):
        changed = list(words)
        for place in chosen.sample(range(100), 2):
            changed[place] = f"new{chosen.random()}"
        texts[copy] = " ".join(changed)
    sets = {i: shingles(text) for i, text in texts.items()}
    close = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    smallest, before = {i: i for i in sets}, None
    while smallest != before:
        before = dict(smallest)
        for a, b in close:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    rows = [(i, text, *[None] * 5) for i, text in texts.items()]
    found = near_duplicates.group_near_duplicates(frame(spark, rows), shingle_words=3, percent=85).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == smallest


def test_one_of_each_group_stays(spark):
    text = sentence(4, 60)
    rows = [*odd_rows(), (20, text, "en", "a", 0, None, 0), (21, text, "en", "a", 0, None, 0), (22, text + " end", "en", "a", 0, None, 0)]
    kept = near_duplicates.drop_near_duplicates(frame(spark, rows))
    assert sorted((row["doc_id"] or 0) for row in kept.collect()) == [0, 1, 2, 3, 4, 5, 6, 7, 8, 20]
    assert near_duplicates.drop_near_duplicates(frame(spark, [])).count() == 0


def test_repeated_runs_of_lines_go(spark):
    a, b, c = (sentence(i, 30) for i in (11, 12, 13))
    long = sentence(14, 70)
    rows = [(1, f"{a}\n{b}\n\nfirst", *[None] * 5), (2, f"start\n{a}\n{b}\nlast", *[None] * 5), (3, f"{a}\n{c}", *[None] * 5),
            (4, f"{long}\n{long}\nrest", *[None] * 5), (5, long, *[None] * 5), (6, None, *[None] * 5), (7, "", *[None] * 5)]
    found = {row["doc_id"]: (row["text"], row["removed_lines"]) for row in line_dedup.remove_repeated_lines(frame(spark, rows)).collect()}
    assert found == {1: (f"{a}\n{b}\n\nfirst", 0), 2: ("start\nlast", 2), 3: (f"{a}\n{c}", 0), 4: (f"{long}\nrest", 1), 5: ("", 1), 6: (None, 0), 7: ("", 0)}
    assert line_dedup.remove_repeated_lines(frame(spark, odd_rows())).count() == len(odd_rows())
    assert line_dedup.remove_repeated_lines(frame(spark, [])).count() == 0


def test_tiles_are_the_longest_first():
    doc, item = "x a b c d e f y g h i j k".split(), "g h i j k a b c d e f".split()
    places = [(p, q) for p in range(len(doc) - 2) for q in range(len(item) - 2) if doc[p:p + 3] == item[q:q + 3]]
    assert decontamination.tile(places, 3) == [(1, 5, 6), (8, 0, 5)]
    # Overlapping matches: a marked word is not used twice.
    assert decontamination.tile([(0, 0), (1, 1), (2, 2), (2, 6), (3, 7), (4, 8)], 3) == [(0, 0, 5)]


def test_passages_are_found_in_any_order(spark):
    passage = sentence(21, 30).split()
    turned = " ".join([*passage[15:], "between", *passage[:15]])
    rows = [*odd_rows(), (30, sentence(22, 50) + " " + " ".join(passage), *[None] * 5), (31, turned.upper(), *[None] * 5),
            (32, " ".join(passage[:10]), *[None] * 5)]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (3, "short"), (None, "")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(frame(spark, rows), items)
    assert sorted((row["doc_id"], row["item_id"], row["coverage"]) for row in found.collect()) == [(30, 1, 1.0), (31, 1, 1.0)]
    clean = decontamination.remove_contaminated(frame(spark, rows), items)
    assert clean.count() == len(rows) - 2 and clean.columns == frame(spark, rows).columns
    assert decontamination.remove_contaminated(frame(spark, []), items).count() == 0
    assert decontamination.remove_contaminated(frame(spark, rows), items.limit(0)).count() == len(rows)


def test_license_notices(spark):
    texts = {40: "Intro. Released under the MIT License. All rights reserved", 41: "licensed under CC-BY-NC 4.0, cc by", 42: "the mit license",
             43: "Licensed under the (old) Apache License, Version 2.0", 44: "rights reserved all"}
    rows = [*odd_rows(), *[(i, text, *[None] * 5) for i, text in texts.items()]]
    found = license_scan.scan_licenses(frame(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {row["doc_id"]: row for row in found}
    assert [by_id[i]["labels"] for i in texts] == ["mit,reserved", "cc-by,cc-by-nc", "", "apache", ""]
    assert (by_id[41]["n_base"], by_id[41]["first_word"], by_id[41]["last_word"], by_id[41]["n_words"]) == (2, 2, 7, 9)
    assert (by_id[1]["n_words"], by_id[1]["first_word"], by_id[7]["n_words"]) == (0, None, 20_000)
    assert license_scan.scan_licenses(frame(spark, [])).where(F.lit(True)).count() == 0
