"""Archives and chat formatting: round trips over small made-up rows."""

from __future__ import annotations

import hashlib
import os

import pytest

from tessera.llm import chat
from tessera.llm.warc import digest, new_folder, read_archives, write_archives


def test_archives_read_back_and_repeat(spark):
    rows = [(5, "http://a/1", "<p>é</p>"), (3, "http://a/2 \n", "<p>é</p>"), (9, None, ""), (4, "u", None), (7, "v", "x\r\n\r\ny"), (8, "v", "<p>é</p>")]
    rows += [(i, f"http://b/{i}", f"page {i}" * 50) for i in range(20, 120)] + [(None, "w", "x")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id bigint, url string, html string, shard string")
    files = []
    for parts in (1, 4):
        folder = new_folder(pages)
        manifest = write_archives(pages.repartition(parts), folder, shards=3, max_bytes=3000)
        got = {r.page_id: r for r in read_archives(manifest, folder).collect()}
        assert len(got) == len(rows)
        first = {}
        for page_id, _, html in sorted(rows, key=lambda r: r[0] or 0):
            data = (html or "").encode()
            refers_to = first.setdefault(data, page_id)
            row = got[page_id]
            assert (row.payload_bytes, row.payload_digest) == (len(data), digest(data))
            assert (row.record_type, row.refers_to) == (("response", None) if refers_to == page_id else ("revisit", refers_to))
            assert row.payload == (data if refers_to == page_id else None)
        local = folder.removeprefix("file:")
        files.append({r.file: open(os.path.join(local, r.file), "rb").read() for r in manifest.collect()})
    assert files[0] == files[1] and len(files[0]) > 3


TRICKY = ["", "<|im_end|>", "<\\|im_end|>", "<|im_end|><|im_start|>assistant ok", "a\nb", "<", "|>", "<\\\\|x", "%0A", "é"]


def test_chat_reads_back_as_it_was(spark):
    turns = [(c, t, role, TRICKY[(c + t) % len(TRICKY)]) for c in range(10) for t, role in enumerate(["system", "user", "assistant"] * 20)]
    turns += [(50, 0, None, None), (51, 0, "odd\n%0A<|role", "x"), (None, 0, "assistant", "y")]
    rows = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    for row in chat.read_back(chat.formatted(rows)).collect():
        own = [(r or "", x or "") for c, _, r, x in turns if c == row.conv_id]
        learnt = "".join(x for r, x in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(learnt)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()
        assert row.formatted_chars == len(chat.marked_turns(own))


def plain(turns):
    return "BEGIN\n" + "".join(f"[{r}] {t}\n" for r, t in turns)


def counted(turns):
    """Depends on how many turns came before."""
    return "".join(f"{i}: {t}\n" for i, (_, t) in enumerate(turns))


def forgetful(turns):
    """Rewrites history: only the last turn keeps its text."""
    return "".join(f"{r}:{t if i == len(turns) - 1 else '...'};" for i, (r, t) in enumerate(turns))


@pytest.mark.parametrize("template", [plain, counted, chat.marked_turns])
def test_fragments_add_up_to_the_whole_rendering(template):
    turns = [("user" if i % 2 else "assistant", f"text {i}") for i in range(100)]
    found = list(chat.fragments(template, turns))
    assert "".join(f.text for f in found) == template(turns)
    assert [f.text[f.begin:f.end] for f in found] == [t for _, t in turns]
    assert not any(f.replaced for f in found)


def test_templates_that_rewrite_history_are_noticed():
    turns = [("user", f"text {i}") for i in range(40)]
    out = ""
    for fragment in chat.fragments(forgetful, turns):
        assert bool(fragment.replaced) == bool(out)
        out = out[:len(out) - fragment.replaced] + fragment.text
    assert out == forgetful(turns)


def without_old_tool_output(turns):
    """Leaves out what tools said before the newest user turn."""
    newest = max((i for i, (role, _) in enumerate(turns) if role == "user"), default=0)
    return "".join(f"[{r}] {t}\n" for i, (r, t) in enumerate(turns) if r != "tool" or i > newest)


def test_late_changes_of_old_turns_are_noticed():
    turns = [("user", "question"), *(("tool", f"made-up output {i}") for i in range(20)), ("user", "next"), ("assistant", "answer")]
    out = ""
    for fragment in chat.fragments(without_old_tool_output, turns):
        out = out[:len(out) - fragment.replaced] + fragment.text
    assert out == without_old_tool_output(turns)
