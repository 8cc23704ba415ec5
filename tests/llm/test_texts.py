"""Operators on texts, each against a plain version of what it promises."""

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from turnout.llm import contexts, languages, mixing, overlaps, repeats, segmentation, sketches, templates

LAST = 1 << 62


def words(text):
    return (text or "").encode().split()


def low(doc_id):
    return LAST if doc_id is None else doc_id


def test_repeats_match_a_search_of_all_windows(documents, empty):
    first, want = {}, []
    rows = [(low(r.doc_id), words(r.text)) for r in documents.collect()]
    for doc, text in rows:
        for at in range(len(text) - 12):
            key = tuple(text[at:at + 13])
            first[key] = min(doc, first.get(key, LAST))
    for doc, text in rows:
        stay = [True] * len(text)
        for at in range(len(text) - 12):
            if first[tuple(text[at:at + 13])] < doc:
                stay[at:at + 13] = [False] * 13
        kept = [w for w, s in zip(text, stay) if s]
        want.append((doc, len(text), len(text) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
    got = [(low(r.doc_id), r.n_words, r.n_removed, r.kept_sha256) for r in repeats.drop_repeats(documents).collect()]
    assert sorted(got) == sorted(want)
    assert sum(g[2] for g in got) > 0
    assert repeats.drop_repeats(empty).count() == 0


def test_overlaps_match_a_comparison_of_all_pairs(documents, empty):
    rows = [(r.doc_id, words((r.text or "").lower() if (r.text or "").isascii() else r.text)) for r in documents.collect()]
    rows = [(doc, [w.lower() for w in text]) for doc, text in rows]
    sets = [{tuple(t[k:k + 5]) for k in range(max(1, len(t) - 4))} if t else set() for _, t in rows]
    root, having = list(range(len(sets))), defaultdict(list)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, own in enumerate(sets):
        both = Counter(j for shingle in own for j in having[shingle])
        for shingle in own:
            having[shingle].append(i)
        for j, n in both.items():
            if 100 * n >= 80 * (len(own) + len(sets[j]) - n):
                root[find(i)] = find(j)
    least = defaultdict(lambda: LAST)
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least[find(i)], low(doc))
    want = sorted((low(doc), len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))
    got = sorted((low(r.doc_id), r.n_shingles, low(r.component_id)) for r in overlaps.link_overlapping(documents).collect())
    assert got == want
    assert overlaps.link_overlapping(empty).count() == 0


def test_sets_that_share_a_shingle_meet_only_where_they_may_link(spark):
    # Made-up places of two shingles: one that 300 sets have, most of them after many of their own, and one that few have.
    rows = []
    for shingle, size in ((1, 300), (2, 9)):
        for k in range(size):
            n = 60 + k * 7 % 41
            rows.append((shingle, 1000 * shingle + k, n, n - k * 5 % (n // 5 + 1), size, k % 50))
    lists = spark.createDataFrame(rows, "shingle long, node long, n long, rest long, size long, root long")
    want = {(a[1], b[1]) for a in rows for b in rows
            if a[0] == b[0] and a[5] != b[5] and (a[2], a[1]) < (b[2], b[1]) and 100 * a[2] >= 80 * b[2] and 180 * min(a[3], b[3]) >= 80 * (a[2] + b[2])}
    got = [tuple(r) for r in overlaps.candidates(lists, 80).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert {a // 1000 for a, _ in got} == {1, 2} and len(got) < 300 * 299 // 4


def test_base_scores_are_exact_and_the_tree_is_a_probability(documents, empty):
    learn = F.col("doc_id") % 10 != 3
    got = {r.doc_id: r for r in contexts.score_texts(documents, learn).collect()}
    rows = documents.dropDuplicates(["doc_id"]).collect()
    count = Counter()
    for r in documents.collect():
        if r.doc_id is not None and r.doc_id % 10 != 3:
            count.update([w.lower() for w in words(r.text)] + [None])
    total, kinds = sum(count.values()), len(count)
    for r in rows:
        tokens = [w.lower() for w in words(r.text)] + [None]
        assert got[r.doc_id].n_tokens == len(tokens) and got[r.doc_id].train_tokens == total
        assert got[r.doc_id].n_known == sum(count[t] > 0 for t in tokens)
        base = sum(math.log10((count[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens)
        assert math.isclose(got[r.doc_id].base_score, base, rel_tol=1e-9)
        assert got[r.doc_id].score < 0
    assert contexts.score_texts(empty, learn).count() == 0


def test_contexts_are_worked_out_in_little_memory():
    draw = random.Random(7)
    codes = contexts.byte_codes(pa.array(["".join(draw.choices("abcdefgh ", k=50_000))]))[0]
    group = pa.table({"key": sorted(set(codes.tolist())), "n": [1] * len(set(codes.tolist()))})
    tracemalloc.start()
    try:
        contexts._top_nodes(group)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 400 * len(group)


def test_mix_takes_each_source_to_its_target(documents, empty):
    rows = mixing.taken_words(documents, block_words=64).collect()
    assert len(rows) == documents.count()
    assert all(r.taken <= 2 * r["size"] for r in rows)
    sources = defaultdict(int)
    for r in rows:
        sources[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in sources.items())
    total = sum(r["size"] for r in rows)
    assert abs(sum(r.taken for r in rows) - 1.5 * total) < len(sources)
    assert mixing.taken_words(empty).count() == 0


def test_every_stretch_of_the_mix_keeps_the_sources_near_their_targets(spark):
    # Made-up documents of three sources, one of which is small.
    docs = spark.createDataFrame([(k, "abc"[min(k % 10, 2)], f"w{k} " * (20 + k % 50)) for k in range(600)], "doc_id long, source string, text string")
    sized, pieces = mixing.mix_sources(docs, block_words=64)
    rows = pieces.join(sized, "place").select("slot", "target", "n_words", "doc_id").orderBy("slot").collect()
    targets = {r.target for r in rows}
    so_far, total = Counter(), 0
    for r, after in zip(rows, [*rows[1:], None]):
        so_far[r.target] += r.n_words
        total += r.n_words
        if after and after.slot != r.slot:
            assert all(abs(so_far[t] - total * t / sum(targets)) < 5 * 64 for t in targets)
    first = {r.doc_id: r.first_slot for r in mixing.taken_words(docs, block_words=64).collect()}
    assert all(first[doc] == min(r.slot for r in rows if r.doc_id == doc) for doc in {r.doc_id for r in rows})


def test_targets_above_the_limit_go_to_the_others():
    assert mixing.target_words([10, 100, 100], [3, 1, 2], 1.5, 2) == [20, 295 / 3, 590 / 3]


def test_languages_are_found_in_held_out_texts(documents, empty):
    models = languages.train_letter_models(documents.where("doc_id % 4 <> 2"))
    got = languages.identify_languages(documents, models).collect()
    held = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 2 and r.doc_id < 9000]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {9001, 9002, 9003}
    assert languages.train_letter_models(empty) is None
    assert {r.lang_pred for r in languages.identify_languages(documents, None).collect()} == {"und"}


def test_texts_in_a_language_left_out_of_training_are_rejected(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text", "lang")
    models = languages.train_letter_models(docs.where("lang <> 'es'"))
    got = languages.identify_languages(docs.where("lang in ('es', 'de') and length(text) >= 200"), models).groupBy("lang").agg(F.avg(F.col("rejected").cast("int"))).collect()
    rejected = dict(map(tuple, got))
    assert rejected["es"] > 0.95 and rejected["de"] < 0.01


def test_segmentations_are_the_best_of_all(documents, empty):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = segmentation.encode_n_best(documents, model)
    assert got.where("restored").count() == documents.count()
    assert segmentation.encode_n_best(empty, model).count() == 0
    back = segmentation.decode_ids(got.withColumn("ids", F.col("segmentations")[0]["ids"]), model)
    assert back.where("decoded = coalesce(text, '')").count() == documents.count()
    with open(model, "rb") as file:
        proto = file.read()
    lattice, pieces = segmentation.PieceLattice(proto, 3), SentencePieceProcessor(model_proto=proto)
    scores = {pieces.id_to_piece(i).replace("▁", " "): pieces.get_score(i) for i in range(pieces.vocab_size()) if not pieces.is_byte(i) and not pieces.is_control(i)}
    raw = min(scores.values()) - 10

    def every(text):
        if not text:
            return [0.0]
        alone = [] if text[0] in scores else [(raw * len(text[0].encode()), 1)]
        firsts = alone + [(scores[text[:k]], k) for k in range(1, len(text) + 1) if text[:k] in scores]
        return [score + rest for score, k in firsts for rest in every(text[k:])]

    # Made-up texts; the last ones have characters that are no pieces.
    texts = ["the cat", "in,on it", "ed.  x", " lead", "x ", "a\nb", "", "\0", "é▁😀 z"]
    for text, found in zip(texts, lattice.segment(texts)):
        want = sorted(every(" " + text), reverse=True)[:3] if text else [0.0]
        assert len(found) == len(want) and all(math.isclose(score, best, rel_tol=1e-9) for (score, _), best in zip(found, want))
        assert segmentation._decode(lattice.bytes_of, found[0][1]) == text


def test_a_worker_keeps_no_words_after_a_task(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "a few words")], "doc_id long, text string")
    steps, add = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, step, schema: steps.append(step) or add(self, step, schema))
    segmentation.encode_n_best(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for _ in steps[0](iter(docs.toArrow().to_batches())):
        assert any(lattice.young for lattice in segmentation._LATTICES.values())
    assert not any(lattice.young or lattice.old or lattice.tails for lattice in segmentation._LATTICES.values())


def test_fingerprints_tell_how_much_two_versions_share(documents, empty):
    rows = sketches.fingerprint_versions(documents).collect()
    texts = sorted(((r.doc_id, r.text or "") for r in documents.collect() if r.doc_id is not None and r.doc_id != 9005), reverse=True)
    assert len(rows) == documents.count()
    by_id = {r.doc_id: r for r in rows}
    for (doc, text), (_, after) in zip(texts, texts[1:]):
        if doc - 1 == _:
            third = len(text) // 3
            edited = text[:len(text) - third] + after[:third]
            assert by_id[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert by_id[9004].fingerprint == by_id[9005].fingerprint and by_id[9004].near_next <= 1
    assert sketches.fingerprint_versions(empty).count() == 0


def test_lines_of_one_template_go_and_copies_stay(spark):
    # Invented lines: a notice with changing fields in unlike documents, and one document copied often.
    notice = "This page was last changed by user {} on day {} of the year and is free to use"
    names = [a + b for a in "abcdef" for b in "uvwxy"]
    texts = [f"{name} begins in its own way\n{notice.format('ab' * (k % 5 + 1), k)}\nclosing words of {name}" for k, name in enumerate(names)]
    copies = ["The same old tale is told once more tonight\nand nobody minds it at all my friend"] * 40
    docs = spark.createDataFrame(list(enumerate([*texts, *copies, None, ""])), "doc_id long, text string")
    got = {r.doc_id: r for r in templates.drop_recurring_lines(docs).collect()}
    assert all("last changed" not in got[k].text and "closing" in got[k].text for k in range(30))
    assert all(got[30 + k].n_dropped == 0 and got[30 + k].text == copies[0] for k in range(40))
    assert got[70].text is None and got[71].text == ""
    assert templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_rows_of_numbers_stay_and_repeated_notices_go(spark):
    # Invented tables: unlike rows of numbers in unlike documents, each with one notice.
    texts = [f"{invented_line(k)}\n" + "\n".join(" ".join(str(k * 37 + n * m) for m in range(12)) for n in range(3)) + "\nall rights to these 12 figures are free" for k in range(15)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in templates.drop_recurring_lines(docs).collect()) == [(k, t.rsplit("\n", 1)[0]) for k, t in enumerate(texts)]


def test_components_may_have_negative_ids(spark):
    # Invented copies.
    docs = spark.createDataFrame([(-5, "one two three four five six"), (3, "one two three four five six"), (-1, "other words")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in overlaps.link_overlapping(docs).collect()} == {-5: -5, 3: -5, -1: -1}


def invented_line(*name):
    """Twelve made-up words without digits, the same for the same name."""
    return " ".join("".join(chr(97 + b % 26) for b in hashlib.sha256(repr((*name, n)).encode()).digest()[:6]) for n in range(12))


def test_shared_lines_go_however_often_documents_are_copied(spark):
    # Invented lines: a notice in unlike documents, each copied three times, and one document copied often.
    notice = "All that is written here may be read by anybody at no cost at all"
    texts = [f"{invented_line(k)}\n{notice}" for k in range(12)] * 3 + [f"Only this\n{notice}"] * 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = templates.drop_recurring_lines(docs).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(k, text.split("\n")[0]) for k, text in enumerate(texts)]


def test_pages_that_share_most_lines_are_no_copies(spark):
    # Invented lines: pages of one site with ten shared lines and three of their own, and near copies of one long document.
    for site in range(2):
        shared = [invented_line(site, k) for k in range(10)]
        pages = ["\n".join([*shared[:5], *(invented_line(site, k, page) for k in range(3)), *shared[5:]]) for page in range(20)]
        story = [word for k in range(20) for word in [*invented_line("story", site, k).split(" "), "\n"]][:-1]
        copies = [" ".join([*story[:7 * k + 1], "changed", *story[7 * k + 2:]]) for k in range(30)]
        docs = spark.createDataFrame(list(enumerate(pages + copies)), "doc_id long, text string")
        got = {r.doc_id: r for r in templates.drop_recurring_lines(docs).collect()}
        assert all(got[k].text == "\n".join(page.split("\n")[5:8]) for k, page in enumerate(pages))
        assert all(got[20 + k].text == text for k, text in enumerate(copies))


@pytest.mark.parametrize("build", [lambda docs: repeats._shared_anchors(docs, 13), templates.recurring_templates])
def test_a_task_holds_a_small_part_of_its_texts_at_once(spark, monkeypatch, build):
    docs = spark.createDataFrame([(1, "a few words")], "id long, text string")
    steps, add = [], type(docs).mapInArrow
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, step, schema: steps.append(step) or add(self, step, schema))
    build(docs)
    draw = random.Random(7)
    texts = [" ".join(str(draw.randrange(10**6)) + "w" for _ in range(2500)) for _ in range(800)]
    size = sum(map(len, texts))
    ids = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([ids, ids, pa.array(texts)], ["id", "key", "text"])
    tracemalloc.start()
    try:
        for _ in steps[0](iter([batch])):
            pass
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 3 * size
