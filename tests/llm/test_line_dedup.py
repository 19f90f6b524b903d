from collections import defaultdict

from obsgrid.llm import queries
from obsgrid.llm.line_dedup import drop_common_lines
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    check_and_collect_rows,
    add_colliding_columns,
)

FOOTER = "All rights reserved."


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)
    max_doc_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(ids) >= 3 and len(line) >= 20
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if max_doc_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines)


def test_keeps_common_line_only_in_document_with_max_id(spark):
    short_line, accented_line = FOOTER[:19], "É" * 20
    rows = [
        (1, f"first\n{FOOTER}\n{short_line}\n\t{FOOTER.upper()}\r\n{accented_line}\n"),
        (2, FOOTER),
        (3, f"{short_line}\n{accented_line}"),
        (9, f"{FOOTER}\n{short_line}\n{accented_line.lower()}\n{FOOTER}"),
    ]
    deduped_df = drop_common_lines(documents(spark, rows)).drop("text")
    expected = [
        (1, f"first\n{short_line}\n{accented_line}\n", 6, 2),
        (2, "", 1, 1),
        (*rows[2], 2, 0),
        (*rows[3], 4, 0),
    ]
    assert sorted(deduped_df.collect()) == expected


def test_edge_case_rows_match_reference_without_python_udfs(spark, chance, capsys):
    shared_lines = [
        generate_text(chance, num_words, lang)
        for num_words in (2, 5, 9)
        for lang in ("en", "de", "ru")
    ]
    texts = [
        "\n".join(chance.choices([*shared_lines, "", generate_text(chance, 8)], k=6))
        for _ in range(12)
    ]
    rows = make_edge_case_rows(
        [*texts, "\n".join(chance.choices(shared_lines, k=60_000))]
    )
    deduped_df = drop_common_lines(
        add_colliding_columns(documents(spark, rows), "N_LINES")
    )
    assert check_and_collect_rows(
        deduped_df, "doc_id", "kept_text", "n_lines", "n_dropped"
    ) == sort_rows(reference_line_dedup(rows))
    deduped_df.explain()
    assert not {"Python", "Arrow"} & set(
        capsys.readouterr().out.replace("Eval", " ").split()
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_common_lines(no_docs).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_dedup(spark, sample_dir), queries.LINE_DEDUP_SQL, sample_dir
    )
