"""Command-line entry points for the general jobs.

    python -m threadscope.cli top-terms IN OUT FIELD BY
    python -m threadscope.cli ranked-metric IN OUT METRIC BY
    python -m threadscope.cli report NAME IN OUT
    python -m threadscope.cli term-counts IN OUT TERMS FIELD BY
    python -m threadscope.cli dump-reports DUMPS OUT NAMES [TERMS]
    python -m threadscope.cli rank-results RESULTS OUT
    python -m threadscope.cli compact-dumps DUMPS OUT FILES

IN is a comment table (Parquet), OUT the output folder, which is replaced.
DUMPS is a folder of JSON-lines files, compressed or not, RESULTS one of result
folders.  NAMES are standard reports, split by commas, or '*' for all.  TERMS is a
text file with one term per line; the acronym reports count them.
BY is a column name or '*' for one group 'ALL'.  Exit status: 0 on success,
1 on failure (an unknown column or metric included), 2 on a wrong number of
arguments or an unknown command.
"""

from __future__ import annotations

import sys

from threadscope.plans import dump_jobs, jobs, publish, reports
from threadscope.session import build_session
from threadscope.sources.results import read_lines
from threadscope.sources.tables import read_comments, read_terms

USAGE = __doc__

COMMANDS = {"top-terms": [4], "ranked-metric": [4], "report": [3], "term-counts": [5],
            "dump-reports": [3, 4], "rank-results": [2], "compact-dumps": [3]}


def run(argv: list[str]) -> int:
    if not argv or argv[0] not in COMMANDS or len(argv) - 1 not in COMMANDS[argv[0]]:
        sys.stderr.write(USAGE)
        return 2
    command, args = argv[0], argv[1:]
    try:
        spark = build_session(f"threadscope-{command}")
        if command == "top-terms":
            src, dst, field, by = args
            result = reports.top_terms(read_comments(spark, src), field, by)
            publish.publish_top_terms(spark, result, dst)
        elif command == "ranked-metric":
            src, dst, metric, by = args
            result = reports.ranked_metric(read_comments(spark, src), metric, by)
            publish.publish_ranked(spark, result, dst, "value", "double")
        elif command == "term-counts":
            src, dst, terms, field, by = args
            counts = jobs.term_list_counts(read_comments(spark, src), read_terms(spark, terms), field, by)
            publish.publish_term_counts(spark, counts, dst)
        elif command == "dump-reports":
            src, dst, names, *terms = args
            dump_jobs.reports_from_lines(spark, read_lines(spark, src), dst, None if names == "*" else names.split(","),
                                         read_terms(spark, terms[0]) if terms else None)
        elif command == "rank-results":
            dump_jobs.rank_result_folders(spark, *args)
        elif command == "compact-dumps":
            dump_jobs.compact_dump_files(spark, args[0], args[1], int(args[2]))
        else:
            name, src, dst = args
            if name not in reports.STANDARD_REPORTS:
                raise ValueError(f"unknown report {name!r}; choose one of {sorted(reports.STANDARD_REPORTS)}")
            kind, field, by, vocab = reports.STANDARD_REPORTS[name]
            comments = read_comments(spark, src)
            if kind == "terms":
                vocabulary = reports.DEFAULT_ACRONYMS if vocab else None
                publish.publish_top_terms(spark, reports.top_terms(comments, field, by,
                                                                   vocabulary=vocabulary), dst)
            else:
                publish.publish_ranked(spark, reports.rank_groups_by(comments, field, by), dst,
                                       field, reports.METRIC_TYPES[field])
    except Exception as exc:
        sys.stderr.write(f"{command} failed: {exc}\n")
        return 1
    return 0


def main() -> None:
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
