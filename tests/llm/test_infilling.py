"""Texts rearranged for infilling, against a plain version that works on whole strings."""

import hashlib

import pytest

from cardscreen.llm import infilling as I


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _rearranged(doc_id, text: str) -> tuple[str, str, object, object]:
    """Form, output and lengths of prefix and middle, by slicing the whole text."""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    if not text or "<P>" in text or "<S>" in text or "<M>" in text or h3 % 100 >= 90:
        return "plain", text, None, None
    a, b = sorted([h1 % (len(text) + 1), h2 % (len(text) + 1)])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h4 % 100 < 20:
        return "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", a, b - a
    return "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", a, b - a


# Made-up texts: of one character, longer than many pieces, with marks, and with characters beyond 16 bits.
TEXTS = ["a", "ab", "", None, "no <M> here", "\U0001f600é\n" * 30, "word " * 50, "x<", "<P", " "]


@pytest.mark.parametrize("piece", [3, 1 << 16])
def test_outputs_and_restored_texts_equal_the_plain_version(spark, monkeypatch, piece):
    monkeypatch.setattr(I, "PIECE", piece)
    rows = [(i, TEXTS[i % len(TEXTS)], "extra") for i in range(120)]
    rows += [(7, "another text of one id", ""), *rows[5:9], *rows[5:7]]  # an id with two texts, and repeated rows
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, piece STRING").repartition(5)
    pieces = I.cut_texts(docs)

    expected = [(i, *_rearranged(i, text or ""), _sha(text or ""), len(text or "")) for i, text, _ in rows]
    assert {form for _, form, *_ in expected} == {"plain", "psm", "spm"}
    got = [(r.id, r.form, r.output) for r in I.output_texts(pieces).collect()]
    assert sorted(got) == sorted(row[:3] for row in expected)
    digests = [
        (r.id, r.form, r.output_sha256, r.restored_sha256, r.n, None if r.form == "plain" else (r.first_cut, r.second_cut - r.first_cut))
        for r in I.digest_texts(pieces).collect()
    ]
    wanted = [(i, form, _sha(out), sha, n, None if a is None else (a, b)) for i, form, out, a, b, sha, n in expected]
    assert sorted(digests, key=str) == sorted(wanted, key=str)


def test_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "some text"), (None, None)], "doc_id LONG, text STRING")
    got = {r.n: r for r in I.digest_texts(I.cut_texts(docs)).collect()}
    assert got[9].restored_sha256 == _sha("some text") and got[9].form == _rearranged("", "some text")[0]
    assert got[0].output_sha256 == got[0].restored_sha256 == _sha("") and got[0].form == "plain"
    assert I.digest_texts(I.cut_texts(docs.limit(0))).count() == 0


def test_documents(spark, small_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = I.document_infilling(spark, small_dir).collect()
    assert len(got) == len(texts)
    for r in got:
        form, output, prefix, middle = _rearranged(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(texts[r.doc_id]), form, prefix, middle)
        assert (r.output_sha256, r.restored_sha256) == (_sha(output), _sha(texts[r.doc_id]))
