"""Phrase counts and ranks against a plain count of all runs of words."""

import re
from collections import Counter

import numpy as np

from turnout.llm import phrases


def plain_phrases(rows, least, covered, top, most_words=3):
    counts, words = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", text):
            run = re.findall("[^ \t]+", piece)
            words[lang] += len(run)
            for n in range(1, most_words + 1):
                counts.update((lang, tuple(run[k:k + n])) for k in range(len(run) - n + 1))
    found = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= least}
    hidden = set()
    for (lang, p), n in found.items():
        for size in range(2, len(p)):
            for k in range(len(p) - size + 1):
                part = (lang, p[k:k + size])
                if 100 * n >= covered * counts[part]:
                    hidden.add(part)
    ranked = []
    for (lang, p), a in found.items():
        if (lang, p) not in hidden:
            cuts = [(10**6 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked.append((lang, -score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    out, place = [], Counter()
    for lang, score, a, phrase, left, right in sorted(ranked):
        place[lang] += 1
        if place[lang] <= top:
            out.append((lang, place[lang], phrase.decode(), -a, left, right, words[lang], -score))
    return out


def mined(docs, **options):
    return sorted(tuple(r) for r in phrases.mine_phrases(docs, **options).collect())


def test_phrases_match_a_plain_count(documents, empty):
    rows = [(r.lang, r.text) for r in documents.collect()]
    got = mined(documents)
    assert got == sorted(plain_phrases(rows, 10, 50, 2000)) and len(got) > 100
    assert phrases.mine_phrases(empty).count() == 0


def test_longer_phrases_from_many_shards(documents, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_WORDS", 3000)
    rows = [(r.lang, r.text) for r in documents.collect()]
    assert mined(documents, most_words=4, least=4, covered=80, top=50) == sorted(plain_phrases(rows, 4, 80, 50, 4))


def test_index_extends_phrases_on_both_sides():
    chance = np.random.default_rng(3)
    text = chance.integers(0, 5, 400)
    index = phrases.ShardIndex(np.append(text, 0), 4)
    whole = tuple(text.tolist())
    for sides in ((0, 0, 0), (1, 1, 1), (0, 1, 0), (1, 0, 0)):
        found = index.single_words()
        for side in sides:
            found = index.extend(found, side)
        want = Counter(w for k in range(len(whole) - 3) if 0 not in (w := whole[k:k + 4]))
        assert dict(zip(map(tuple, found.words.tolist()), found.sizes.tolist())) == want
