"""Labelers that vote on personal data, and the spans they add."""

from __future__ import annotations

import numpy as np

from epispark.llm import personal_data
from epispark.llm.personal_data import SIZES, estimate_votes, fit_votes, personal_report


def simulated(rng, n=20_000):
    """Votes of four labelers of known reliability on spans of known truth."""
    yes, no = np.array([0.95, 0.7, 0.85, 0.6]), np.array([0.1, 0.2, 0.05, 0.3])
    kinds = rng.integers(0, 3, n)
    truth = rng.random(n) < np.array([0.9, 0.5, 0.2])[kinds]
    votes = (rng.random((n, 4)) < np.where(truth[:, None], yes, no)).astype(int)
    votes[rng.random((n, 4)) < 0.3] = 2
    return yes, no, kinds, truth, votes


def test_reliabilities_are_estimated_without_labels():
    yes, no, kinds, truth, votes = simulated(np.random.default_rng(1))
    found_yes, found_no, share = estimate_votes(votes, kinds, np.ones(len(votes)))
    assert np.abs(found_yes - yes).max() < 0.05 and np.abs(found_no - no).max() < 0.05
    assert abs(share[kinds == 2].mean() - 0.2) < 0.05


def test_classifier_agrees_with_the_truth():
    _, _, kinds, truth, votes = simulated(np.random.default_rng(2))
    patterns = np.ravel_multi_index((kinds, *votes.T, np.ones_like(kinds), np.ones_like(kinds)), SIZES)
    accepted = fit_votes(dict(zip(*(x.tolist() for x in np.unique(patterns, return_counts=True)))))
    assert (np.isin(patterns, list(accepted)) == truth).mean() > 0.88
    assert fit_votes({}) == set()


def test_names_addresses_and_numbers_are_added(spark):
    """All people, addresses and numbers are made up for this test."""
    good = [
        ("My name is Alice Example, phone (555) 123-4567.", {"name": "Alice Example", "number": "(555) 123-4567"}),
        ("Please contact Dr. Thomas Muster at Musterstraße 12, mail t@muster.de", {"name": "Thomas Muster", "address": "Musterstraße 12", "email": "t@muster.de"}),
        ("I live at 12 Long Sample Road, call +1 (555) 555-3674", {"address": "12 Long Sample Road", "phone": "+1 (555) 555-3674"}),
        ("reach me: joe (at) mail (dot) com or 10 rue de la Forme", {"masked_email": "joe (at) mail (dot) com", "address": "10 rue de la Forme"}),
    ]
    plain = ["The invoice 900 12-3456 was paid.", "part 666-12 3456, version 1.2.3.400", "Nothing of the kind stands here.", "", None]
    texts = [t for t, _ in good] * 20 + plain * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_report(docs).collect():
        text, found = texts[row.doc_id], {}
        for span in filter(None, row.spans.split(",")):
            kind, start, end = span.split(":")
            found[kind] = text[int(start) : int(end)]
        assert found == dict(good).get(text, {}), text


def test_candidates_never_overlap():
    rng = np.random.default_rng(3)
    bits = ["Mr. Ann Lee", " 12 Long Road", "+1 (555) 555-3674", "1.2.3.4", "999.1.1.1", " a (at) b.de ", "x@y.de", "(555) 123-4567", "4111 1111 1111 1112", " ", "Calle Mayor 5"]
    for _ in range(2000):
        text = "".join(rng.choice(bits, 6))
        exact, failed = personal_data.pattern_matches(text)
        loose = sorted(personal_data.loose_spans(text, exact, failed))
        assert all(a[2] <= b[0] for a, b in zip(loose, loose[1:]))
        assert all(a[2] <= b[0] or b[2] <= a[0] for a in loose for b in exact)
