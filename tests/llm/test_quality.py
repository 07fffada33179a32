import re
from collections import Counter, defaultdict

from closecast.llm import quality
from tests.llm import made_up

RULES = quality.QualityRules(max_line_docs=3, max_line_share=0.2)
METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept".split()
)


def make_boilerplate_rows():
    menu = made_up.generate_text(900, 45)
    rows = made_up.make_edge_case_rows()
    for n in range(8):
        footer = f"Page {n} of the  SITE" if n % 2 else f"page {n} of the site\r"
        rows.append(
            (
                200 + n,
                f"{menu}\n\n{made_up.generate_text(200 + n, 20 + 9 * n)}\n{footer}",
                "shop",
            )
        )
        rows.append(
            (
                300 + n,
                f"{made_up.generate_text(300 + n, 60)}\n# <a> | 5% & $*\n \n ",
                None,
            )
        )
    rows += [(500 + n, made_up.generate_text(500, 60), "blog") for n in range(6)]
    return (
        rows
        + [(400, f"{menu}\n{made_up.generate_text(400, 10)}\nx\nx\nx ", "blog")] * 5
    )


def brute_force(rows):
    def normalize(line):
        return re.sub("[0-9]", "0", " ".join(made_up.words(made_up.lower(line))))

    documents = {(text or "", host) for _, text, host in rows}
    docs_per_host = Counter(host for _, host in documents)
    doc_freq = defaultdict(int)
    for text, host in documents:
        for line in set(map(normalize, text.split("\n"))) - {""}:
            doc_freq[host, line] += 1

    for doc_id, text, host in rows:
        words, lines = made_up.words(text), (text or "").split("\n")
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        repeat_positions = {
            i + k
            for i, gram in enumerate(trigrams)
            if counts[gram] > 1
            for k in range(3)
        }
        non_blank = [line for line in lines if made_up.words(line)]
        threshold = max(RULES.max_line_docs, RULES.max_line_share * docs_per_host[host])
        cleaned = "\n".join(
            line for line in lines if doc_freq[host, normalize(line)] <= threshold
        )
        base_failed = len(words) < 50 or 100 * len(repeat_positions) > 50 * len(words)
        passed = not base_failed and 2 * len(made_up.words(cleaned)) >= len(words)
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        metrics = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(non_blank) - len(set(non_blank)),
        )
        yield (doc_id, *metrics, len(repeat_positions), base_failed, passed), (
            doc_id,
            cleaned,
            host,
        )


def test_quality_metrics_and_flags_match_brute_force(spark):
    rows = make_boilerplate_rows()
    result = quality.evaluate_quality(made_up.table(spark, rows), rules=RULES)
    assert made_up.collect_row_counts(result, "doc_id", *METRIC_COLUMNS) == Counter(
        m for m, _ in brute_force(rows)
    )
    assert made_up.collect_row_counts(result.filter("depleted"), "doc_id").keys() == {
        *zip(range(200, 204))
    }


def test_cleaning_removes_lines_and_documents_and_preserves_other_columns(spark):
    rows = make_boilerplate_rows()
    docs = made_up.table(spark, rows)
    cleaned = quality.clean_documents(docs, rules=RULES)
    assert cleaned.dtypes == docs.dtypes
    expected = Counter(row for metrics, row in brute_force(rows) if metrics[-1])
    assert made_up.collect_row_counts(cleaned, "doc_id", "text", "source") == expected


def test_empty_table(spark):
    assert not quality.clean_documents(made_up.table(spark, [])).collect()
