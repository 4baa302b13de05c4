import random

from innsight.llm import license_scan
from innsight.llm.license_scan import LicenseAutomaton, words_of
from tests.llm.helpers import by_id, documents, with_clashing_columns


def test_matching_statistics_against_brute_force():
    rng = random.Random(4)
    templates = {str(i): (" ".join(rng.choice("abc") for _ in range(12)),) for i in range(4)}
    automaton = LicenseAutomaton(templates, {"a b": "x", "c": "y"}, min_match=1)
    texts = [words_of(t[0]) for t in templates.values()] + [["a", "b"], ["c"]]
    runs = {tuple(t[i:j]) for t in texts for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    for _ in range(200):
        words = [rng.choice("abcd") for _ in range(30)]
        places, matches = automaton.walk(words)
        assert places == sorted(places, key=lambda p: p[1] + (2 if p[0] == "x" else 1))
        assert sorted(places) == sorted(
            [("x", i) for i in range(29) if words[i : i + 2] == ["a", "b"]] + [("y", i) for i, w in enumerate(words) if w == "c"]
        )
        longest = [max((n for n in range(1, i + 1) if tuple(words[i - n : i]) in runs), default=0) for i in range(1, 31)]
        ends = [(i - n, i) for i, n in enumerate(longest, 1) if n and (i == 30 or longest[i] != n + 1)]
        assert [m[:2] for m in matches] == ends


def _best_coverage(matches, template, gap):
    """Most template words that any chain of matches covers, by trying all chains; a match is (start, end, words)."""
    places = [
        (start, end, place)
        for start, end, words in matches
        for place in range(len(words), len(template) + 1)
        if template[place - len(words) : place] == words
    ]

    def extend(covered, text_end, template_end):
        further = [
            extend(covered + min(end - start, end - text_end, place - template_end), end, place)
            for start, end, place in places
            if end > text_end and place > template_end and start - text_end <= gap
        ]
        return max([covered, *further])

    return max((extend(end - start, end, place) for start, end, place in places), default=0)


def test_chains_against_all_possible_chains():
    rng = random.Random(9)
    template = [rng.choice("abcd") for _ in range(10)]
    automaton = LicenseAutomaton({"t": (" ".join(template),)}, {}, min_match=2, max_gap=2, min_coverage=0.01)
    for _ in range(300):
        words = [rng.choice("abcde") for _ in range(16)]
        matches = automaton.walk(words)[1]
        spans = automaton.chain(matches)
        best = _best_coverage([(s, e, words[s:e]) for s, e, _ in matches], template, 2)
        assert max((coverage for *_, coverage in spans), default=0) == best / 10
        assert all(one[2] <= two[1] for one, two in zip(spans, spans[1:]))


def test_repeated_parts_are_no_notice_and_repeated_notices_are_several():
    automaton = LicenseAutomaton()
    assert automaton.scan("free of charge to any person obtaining a copy " * 8)["spans"] == []
    notice = license_scan.TEMPLATES["isc"][0]
    assert [(s["label"], s["coverage"]) for s in automaton.scan(notice + " " + notice)["spans"]] == [("isc", 1.0)] * 2


def test_every_notice_gets_its_own_label_only():
    automaton = LicenseAutomaton()
    for label, notices in license_scan.TEMPLATES.items():
        for notice in notices:
            assert [s["label"] for s in automaton.scan(f"Some text. {notice} More text.")["spans"]] == [label]


def test_notices_are_covered_despite_changed_words(spark):
    mit = license_scan.TEMPLATES["mit"][1]
    changed = mit.replace("obtaining", "who gets").replace("merge", "join")
    texts = ["Ünrelated text. " + changed + " The end.", "GNU General\nPublic-License and CC-BY", None, "", "free software: you can"]
    rows = by_id(license_scan.scan_licenses(with_clashing_columns(documents(spark, texts), "n_words", "found", "spans")))
    (span,) = rows[0].spans
    assert span.label == "mit" and span.start == 2 and span.coverage > 0.9
    assert [(p.label, p.start) for p in rows[1].phrases] == [("gpl", 0), ("cc-by", 5)]
    assert [rows[i].n_words for i in (1, 2, 3)] == [7, 0, 0]
    assert not rows[2].phrases and not rows[3].phrases and not rows[4].spans


def test_empty_table(spark):
    assert license_scan.scan_licenses(documents(spark, []).limit(0)).count() == 0
