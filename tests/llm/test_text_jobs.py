"""Text jobs against plain models on small made-up texts, odd ones included."""

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logweave.llm import archives, bpe, chat, packing, passages, pii, quality, similar, urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")


@pytest.fixture(scope="module")
def odd():
    """Random strings of pieces that tokenizers treat in special ways."""
    rng = random.Random(1)
    parts = [" ", "\n", "\t", " ", "　", "a", "b", "é", "'s", "'", "22", "!", "中", "😀", "\x1c", "\x85", "the", "aaa"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)] + ["a" * 5000, " " * 999, "", None]


def test_merge_replay_equals_tiktoken(spark, odd):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    encoding = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode(texts(spark, odd), "doc_id", "text", path).collect():
        text = odd[row.id] or ""
        assert row.ids == b"".join(i.to_bytes(4, "little") for i in encoding.encode_ordinary(text))
        assert row.decoded == text.encode()


def test_packing_holds_every_id_once(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(texts(spark, odd), "doc_id", "text", path, window=64).collect()
    docs, sequences = {}, {}
    for p in pieces:
        docs.setdefault(p.id, []).append((p.start, bytes(p.ids)))
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        assert p.length * 4 == len(p.ids)
    for doc, text in enumerate(odd):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert b"".join(i for _, i in sorted(docs[doc])) == b"".join(i.to_bytes(4, "little") for i in ids)
    for found in sequences.values():
        fill = 0
        for offset, length in sorted(found):
            assert offset == fill
            fill += length
        assert fill == 64 or fill & (fill - 1) == 0 and fill < 64


def shingles(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


@pytest.mark.parametrize(("block", "n", "percent"), [(1024, 3, 90), (3, 3, 90), (1024, 5, 80)])
def test_near_copies_equal_brute_force(spark, monkeypatch, block, n, percent):
    monkeypatch.setattr(similar, "BLOCK_SETS", block)
    rng, rows = random.Random(4), [None, "", " \n", "A", "a"]
    vocabulary = [f"w{i}" for i in range(60)]
    for size in (1, 2, 3, 9, 12, 14, 22, 40, 80, 200) * 3:
        base = rng.choices(vocabulary, k=size)
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
    sets, group = [shingles(t, n) for t in rows], list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    groups = similar.similar_groups(texts(spark, rows), "doc_id", "text", n, percent)
    found = {r.id: (r["size"], r.group) for r in groups.collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_parities_never_rule_out_similar_sets():
    import numpy as np

    rng = np.random.default_rng(3)
    for size in (1, 2, 63, 64, 65, 500, 3000):
        a = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        for less in {0, size // 20, size // 10}:
            b = a[less:]
            assert similar.may_be_similar(similar.parities(a), similar.parities(b), len(a) + len(b), 90)
        other = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        assert size < 63 or not similar.may_be_similar(similar.parities(a), similar.parities(other), 2 * size, 90)


def test_a_copy_with_some_new_words_is_not_kept(spark):
    base, new = " ".join(f"w{i}" for i in range(200)), " ".join(f"n{i}" for i in range(30))
    kept = similar.keep_one_of_each(texts(spark, [base, f"{base} {new}", new]))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_repeated_passages_equal_brute_force(spark):
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choices("abcdé 12", k=n))
    a, b = noise(900), noise(210)
    rows = [a + noise(50) + b, noise(30) + a[100:450] + noise(20), b, b[:-1], "x" * 1000, "x" * 199, "ab" * 300, None, "",
            noise(10) + a[300:500] + "Q", a + "z", noise(5) + b + "y" + b]
    data = [(t or "").encode() for t in rows]
    counts = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for row in passages.remove_repeats(texts(spark, rows), "doc_id", "text").collect():
        d = data[row.doc_id]
        gone = {j for i in range(len(d) - 199) if counts[d[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert (row.n_bytes, row.n_removed) == (len(d), len(gone))
        assert row.n_spans == sum(j - 1 not in gone for j in gone)
        assert row.kept == bytes(x for j, x in enumerate(d) if j not in gone)


def test_quality_counts_and_verdicts(spark):
    rng = random.Random(6)
    prose = " ".join("".join(rng.choices("aeioutnsrhld", k=rng.randint(2, 9))) for _ in range(300))
    rows = [prose, "same words here " * 100, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOP ", k=6000)),
            "one two\none two\n \n\n# é|", None, ""]
    found = texts(spark, rows).select("doc_id", quality.quality(F.col("text")).alias("q")).select("doc_id", "q.*").collect()
    assert [r.kept for r in sorted(found)] == [True, False, False, False, False, False]
    fourth = next(r for r in found if r.doc_id == 3)
    assert tuple(fourth)[1:6] == (6, 15, 2, 1, 0)


def test_a_long_text_cannot_hide_repeats_at_its_end(spark):
    rng = random.Random(7)
    prose = " ".join("".join(rng.choices("aeioutnsrhld", k=rng.randint(2, 9))) for _ in range(20_000))[:25 * quality.CHUNK]
    rows = [prose, prose + "the same line again\n" * 200, prose + prose[5000:9000]]
    found = quality.keep_good(texts(spark, rows)).collect()
    assert sorted(r.doc_id for r in found) == [0, 2]


def test_personal_data_is_found_confirmed_and_masked(spark):
    # Made-up contact data and example numbers.
    rows = ["mail a.b@c.example.org, x@y", "at 10.0.0.255 and 10.0.0.256", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
            "é +1 (555) 010-9999.", "call 555-123-4567", "code 555-123-4567", "GB82 WEST 1234 5698 7654 32", None, "1 " * 20_000]
    found = pii.find_personal_data(texts(spark, rows), "text").select(
        "doc_id", pii.listing(pii.all_spans("personal_data")).alias("spans"),
        pii.mask(F.col("text"), pii.all_spans("personal_data")).alias("masked")).collect()
    assert [r.spans for r in sorted(found)] == ["email:5:22", "ip:3:13", "card:5:24", "phone:2:19", "local_phone:5:17", "",
                                                "iban:0:27", "", ""]
    assert sorted(found)[3].masked == "é <phone>."


def test_context_reaches_over_earlier_matches(spark):
    # Made-up numbers and keys.
    rows = ["call 555-123-4567 or 555-987-6543", "SSN 123-45-6789, 987-65-4321", 'github_access_token = "abcdefgh12345678"',
            "call 555-123-4567" + " " * 36 + "555-987-6543", "call " + "555-123-4567 " * 300]
    found = pii.find_personal_data(texts(spark, rows), "text").select(
        "doc_id", pii.listing(pii.all_spans("personal_data")).alias("spans")).collect()
    assert [r.spans for r in sorted(found)] == [
        "local_phone:5:17,local_phone:21:33", "ssn:4:15,ssn:17:28", "secret:23:39", "local_phone:5:17",
        "local_phone:5:17,local_phone:18:30,local_phone:31:43"]


def test_conversations_come_back_from_the_formatted_text():
    rng = random.Random(2)
    # Made-up turns full of the template's own marks.
    parts = ["<", "</s>", "<s>", "\\", "[INST]", "<\\s>", "[", "<<SYS>>", "<</SYS>>", "<<TEXT>>", "x", "\n", "[/INST]"]
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", ""]), "".join(rng.choices(parts, k=rng.randint(0, 6))))
                 for _ in range(rng.randint(0, 4))]
        done = chat.render_conversation(turns, chat.instruction_template)
        assert not done.rewrites and chat.read_turns(done.text) == turns
        assert [chat.unescape(done.text[s["start"]:s["end"]]) for s in done.loss] == [t for r, t in turns if r == "assistant"]


def test_a_template_that_rewrites_history_is_noticed():
    last_only = lambda turns: "".join("" if i < len(turns) - 1 and role == "assistant" else text
                                      for i, (role, text) in enumerate(turns))
    assert chat.render_conversation([("user", "a"), ("assistant", "b"), ("user", "c")], last_only).rewrites


def test_cascades_are_exact_and_rules_win(spark):
    hosts = spark.range(4000).select(F.concat(F.lit("h"), "id").alias("host"), (F.xxhash64("id") % 5 == 0).alias("blocked"))
    judged = hosts.withColumn("shard", urls.shard(F.col("host"), 4)).join(urls.build_cascades(hosts, 4), "shard", "left")
    assert judged.where(urls.is_listed(F.col("host"), F.col("levels")) != F.col("blocked")).count() == 0
    rows = ["http://WWW.example.com/en/x", "http://a.example.com/en/", "https://x.net/fr/1?q", "http://casino.shop.org/a",
            "http://b.casino.org", "http://fine.org/", "no address", None, "http://casino." + "a." * 300 + "org"]
    found = urls.judge_urls(texts(spark, rows), "text").orderBy("doc_id").collect()
    assert [r.verdict for r in found] == ["allow", "block", "block", "block", "block", "allow", "allow", "allow", "block"]
    assert found[0].host == "www.example.com" and found[0].rule == "www.example.com/en/" and found[5].rule is None


def test_archives_come_back_record_by_record(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/é\n", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "z" * 200_000)],
                                  "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    found = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, folder), folder).collect()}
    assert {i: (r.record_type, r.refers_to, r.payload_bytes) for i, r in found.items()} == {
        1: ("response", None, 9), 2: ("revisit", 1, 9), 3: ("response", None, 0), 4: ("revisit", 3, 0), 5: ("response", None, 200_000)}
    assert found[1].url == "http://a/é\n" and found[1].payload.decode() == "<p>é</p>" and found[2].url is None
    assert found[5].payload_digest == base64.b32encode(hashlib.sha1(b"z" * 200_000).digest()).decode()


def test_a_given_block_list_is_held_exactly(spark):
    pages = spark.range(3000).selectExpr("id", "concat('http://h', id, '.org/casino') url")
    listed = spark.range(0, 4000, 7).selectExpr("concat('H', id, '.org') host").union(
        spark.createDataFrame([("h14.org",), (None,)], "host string"))
    found = urls.judge_urls(pages, "url", block_list=listed).collect()
    assert {r.id for r in found if r.verdict == "block"} == set(range(0, 3000, 7)) and len(found) == 3000


def test_addresses_keep_their_escapes():
    for url in ("http://a/b%20c?q=%C3%A9", "http://a/b c", "http://a/\u00e9%20", "", "%"):
        record = archives.make_record(None, url, b"x", None)
        assert archives.read_record(record)[:4] == (None, url, "response", None)
    assert b"WARC-Target-URI: http://a/b%20c\r\n" in archives.make_record(1, "http://a/b%20c", b"", None)


def test_archives_are_read_by_many_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "BYTES_PER_TASK", 1000)
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "repeat(sha2(string(id), 256), 9) html")
    folder = f"file://{tmp_path}/many"
    found = archives.read_archives(archives.write_archives(pages, folder), folder)
    assert found.rdd.getNumPartitions() > 10 and found.count() == 300


def test_slices_hold_all_rows_and_bounded_text():
    import pyarrow as pa

    from logweave.llm.units import text_slices

    values = ["ab", None, "", "long" * 10, "c", "d" * 9, None]
    batch = pa.RecordBatch.from_pydict({"id": list(range(7)), "text": pa.array(values, pa.string())})
    slices = list(text_slices(batch, 1, 10))
    assert [v for part in slices for v in part.column(1).to_pylist()] == values
    assert all(sum(len(v or "") for v in part.column(1).to_pylist()[1:]) <= 10 for part in slices)
    assert [len(part) for part in text_slices(batch.slice(0, 0), 1)] == [0]
