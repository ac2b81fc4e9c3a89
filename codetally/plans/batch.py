"""Batch jobs over a folder of landed tables: one function per job.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<name>.parquet``) and returns a DataFrame.  Jobs that must leave
tables behind write them under the cluster's shared folder
(``spark.checkpoint.dir``) or ``out_dir``, and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codetally.operators import associations, clones, run_health, shared_code
from codetally.operators import corpus as C
from codetally.operators import documented as D
from codetally.operators import facts as X
from codetally.operators import fetch_log as L
from codetally.operators import file_metrics as M
from codetally.operators import files as P
from codetally.operators import repo_metrics as R
from codetally.operators import results as J
from codetally.plans import reports
from codetally.session import new_work_dir, write_table
from codetally.sources import json_sink
from codetally.sources.tables import read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _files(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct Python files with their bytes."""
    return P.python_files(_t(spark, folder, "source_files"))


def _stats(spark: SparkSession, folder: str) -> DataFrame:
    return reports.compute_file_stats(spark, folder)


# Sources, projections and filters -------------------------------------------

def url_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each queued message's body decoded and stripped to a repository URL."""
    return J.queued_urls(_t(spark, folder, "url_queue"))


def extension_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Landed entries that are Python files by their stripped name."""
    return P.extension_filter(_t(spark, folder, "source_files"))


def source_file_validation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct entry with its quarantine reason (NULL = accepted);
    writes the accepted and the quarantined entries as two tables."""
    out_dir = out_dir or new_work_dir(spark, "source_file_validation")
    checked = write_table(P.source_file_validation(_t(spark, folder, "source_files")), f"{out_dir}/checked")
    write_table(checked.where(F.col("reason").isNull()), f"{out_dir}/accepted")
    write_table(checked.where(F.col("reason").isNotNull()), f"{out_dir}/quarantine")
    return checked


def file_text_read(spark: SparkSession, folder: str) -> DataFrame:
    """Each Python file decoded as UTF-8 with universal newlines."""
    return P.file_text_read(_files(spark, folder))


def print_rewrite(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded text with Python 2 print statements rewritten."""
    return P.print_rewrite(_files(spark, folder))


def blank_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Rewritten text without blank lines, with the kept line count."""
    return P.blank_line_removal(_files(spark, folder))


def empty_file_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each decodable file is empty after cleaning."""
    return P.empty_file_filter(_files(spark, folder))


def line_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned lines stripped and with spaces removed, one row per line."""
    return P.line_normalize(_files(spark, folder))


def comment_line_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised lines without comment lines, renumbered."""
    return P.comment_line_filter(_files(spark, folder))


def file_error_isolation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every Python file's analysis status; writes the reject table."""
    out_dir = out_dir or new_work_dir(spark, "file_error_isolation")
    parsed = reports.parsed_files(spark, folder)
    status = parsed.select("file_id", "repository_url", "status")
    status = write_table(status, f"{out_dir}/file_status")
    write_table(status.where(F.col("status") != "ok"), f"{out_dir}/rejected_files")
    return status


# Syntax views ------------------------------------------------------------------

def syntax_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """All syntax-tree nodes of every file that parses, linked to parents."""
    return X.syntax_nodes(P.cleaned_files(P.files_to_parse(_t(spark, folder, "source_files"))))


def reached_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The syntax-tree nodes that the metrics visit."""
    return X.reached_nodes(syntax_nodes(spark, folder))


def file_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per Python file that does not parse, the parser's error and where,
    so that broken landings can be triaged."""
    return X.parse_failures(reports.parsed_files(spark, folder))


def import_refs(spark: SparkSession, folder: str) -> DataFrame:
    return X.import_refs(reports.parsed_files(spark, folder))


def from_import_refs(spark: SparkSession, folder: str) -> DataFrame:
    return X.from_import_refs(reports.parsed_files(spark, folder))


def function_defs(spark: SparkSession, folder: str) -> DataFrame:
    return X.function_defs(reports.parsed_files(spark, folder))


def variable_defs(spark: SparkSession, folder: str) -> DataFrame:
    return X.variable_defs(reports.parsed_files(spark, folder))


def loop_heights(spark: SparkSession, folder: str) -> DataFrame:
    return X.loop_heights(reports.parsed_files(spark, folder))


def comprehension_loops(spark: SparkSession, folder: str) -> DataFrame:
    return X.comprehension_loops(reports.parsed_files(spark, folder))


def external_imports(spark: SparkSession, folder: str) -> DataFrame:
    """Imported names of each ok file that are not Python 2.7 modules."""
    names = X.imported_names(reports.parsed_files(spark, folder))
    return M.external_imports(names, _t(spark, folder, "stdlib_modules"))


# Per-file metrics -----------------------------------------------------------

def file_code_lines(spark: SparkSession, folder: str) -> DataFrame:
    return M.file_code_lines(_stats(spark, folder))


def file_libraries(spark: SparkSession, folder: str) -> DataFrame:
    return M.file_libraries(_stats(spark, folder))


def file_function_totals(spark: SparkSession, folder: str) -> DataFrame:
    return M.file_function_totals(_stats(spark, folder))


def file_variable_total(spark: SparkSession, folder: str) -> DataFrame:
    return M.file_variable_total(_stats(spark, folder))


def loop_height_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return M.loop_height_histogram(loop_heights(spark, folder))


def file_loop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return M.file_loop_summary(_stats(spark, folder))


def file_duplicate_size(spark: SparkSession, folder: str) -> DataFrame:
    return M.file_duplicate_size(_stats(spark, folder))


def file_duplicate_ratio(spark: SparkSession, folder: str) -> DataFrame:
    return M.file_duplicate_ratio(_stats(spark, folder))


def line_shingles(spark: SparkSession, folder: str) -> DataFrame:
    return M.line_shingles(reports.parsed_files(spark, folder))


# Per-repository metrics -----------------------------------------------------

def _per_repo(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return R.per_repository(_t(spark, folder, "source_files"), _stats(spark, folder), [column])


def repo_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _per_repo(spark, folder, "number_of_lines")


def repo_libraries(spark: SparkSession, folder: str) -> DataFrame:
    return _per_repo(spark, folder, "libraries")


def repo_nesting_factor(spark: SparkSession, folder: str) -> DataFrame:
    return _per_repo(spark, folder, "nesting_factor")


def repo_code_duplication(spark: SparkSession, folder: str) -> DataFrame:
    return _per_repo(spark, folder, "code_duplication")


def repo_average_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return _per_repo(spark, folder, "average_parameters")


def repo_average_variables(spark: SparkSession, folder: str) -> DataFrame:
    return _per_repo(spark, folder, "average_variables")


def repo_file_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return R.repo_file_outcomes(_t(spark, folder, "source_files"), _stats(spark, folder))


def repo_zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    return R.repo_zero_fill(
        _t(spark, folder, "repo_urls"), _t(spark, folder, "source_files"), _stats(spark, folder)
    )


def library_repo_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.library_repo_counts(_stats(spark, folder))


def repo_duplicate_blocks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Four-line blocks that several files of one repository have."""
    out_dir = out_dir or new_work_dir(spark, "repo_duplicate_blocks")
    lines = write_table(M.file_code(reports.parsed_files(spark, folder)), f"{out_dir}/code")
    return C.repo_duplicate_blocks(lines, out_dir)


def corpus_totals(spark: SparkSession, folder: str) -> DataFrame:
    return C.corpus_totals(
        _t(spark, folder, "repo_urls"), _t(spark, folder, "source_files"), _stats(spark, folder)
    )


# Copied code ----------------------------------------------------------------

def function_clones(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Functions of at least four statements that their repository holds more
    than once, renamed variables and changed values aside."""
    out_dir = out_dir or new_work_dir(spark, "function_clones")
    files = P.files_to_parse(_t(spark, folder, "source_files"))
    shapes = write_table(X.function_shapes(P.cleaned_files(files)), f"{out_dir}/shapes")
    return clones.function_clones(shapes)


def repo_shared_code(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per repository, how much of its code also occurs in other repositories."""
    out_dir = out_dir or new_work_dir(spark, "repo_shared_code")
    files = write_table(shared_code.file_digests(reports.parsed_files(spark, folder)), f"{out_dir}/files")
    return shared_code.repo_shared_code(_t(spark, folder, "source_files"), files, shared_code.repository_blocks(files))


def repo_families(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Forks, mirrors and other near copies of a repository as one family."""
    out_dir = out_dir or new_work_dir(spark, "repo_families")
    files = shared_code.file_digests(reports.parsed_files(spark, folder))
    return shared_code.repo_families(_t(spark, folder, "source_files"), files, out_dir)


# Reports as JSON ------------------------------------------------------------

def report_to_json(spark: SparkSession, folder: str) -> DataFrame:
    return J.report_to_json(reports.repo_report(spark, folder))


def results_json_sink(
    spark: SparkSession, folder: str, n: int = 1000, out_dir: str | None = None
) -> DataFrame:
    """Write the reports as JSON array files of at most ``n`` objects and
    return what reading them back gives."""
    out_dir = out_dir or new_work_dir(spark, "results_json_sink")
    report = reports.repo_report(spark, folder, out_dir=f"{out_dir}/job")
    json_sink.write_json_arrays(report, f"{out_dir}/reports_json", n)
    return json_sink.read_json_arrays(spark, f"{out_dir}/reports_json")


# Result messages ------------------------------------------------------------

def report_from_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each result message decoded; invalid bodies written to a quarantine."""
    out_dir = out_dir or new_work_dir(spark, "report_from_json")
    messages = _t(spark, folder, "result_messages")
    decoded = write_table(J.report_from_json(messages), f"{out_dir}/decoded")
    bad = messages.join(decoded.where(F.col("status") == "invalid").select("delivery_tag"), "delivery_tag")
    write_table(bad, f"{out_dir}/quarantine")
    return decoded


def results_upsert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge valid results into a table keyed by repository, latest winning.

    The messages are merged into an empty table, then replayed onto the
    result; both versions are written and the replay leaves it unchanged."""
    out_dir = out_dir or new_work_dir(spark, "results_upsert")
    incoming = J.valid_results(_t(spark, folder, "result_messages"))
    first = write_table(J.merge_results(None, incoming), f"{out_dir}/results_v1")
    return write_table(J.merge_results(first, incoming), f"{out_dir}/results_v2")


def corpus_metric_distribution(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Mean, extremes and exact percentiles of each metric over the latest
    reports of all repositories with code."""
    out_dir = out_dir or new_work_dir(spark, "corpus_metric_distribution")
    latest = J.merge_results(None, J.valid_results(_t(spark, folder, "result_messages")))
    return run_health.metric_distribution(latest, out_dir)


def run_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per repository, how far the run got with it."""
    return run_health.run_reconciliation(*(_t(spark, folder, name) for name in (
        "repo_urls", "url_queue", "fetch_attempts", "source_files", "result_messages")))


def pending_urls(spark: SparkSession, folder: str) -> DataFrame:
    return J.pending_urls(_t(spark, folder, "url_queue"), _t(spark, folder, "result_messages"))


# Fetch log ------------------------------------------------------------------

def fetch_latest_attempt(spark: SparkSession, folder: str) -> DataFrame:
    return L.fetch_latest_attempt(_t(spark, folder, "fetch_attempts"))


def fetch_failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    return L.fetch_failure_summary(_t(spark, folder, "fetch_attempts"))


def refetch_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return L.refetch_candidates(_t(spark, folder, "repo_urls"), _t(spark, folder, "fetch_attempts"))


# Documented metrics ---------------------------------------------------------

def _documented(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Documented metrics per repository.  The per-file facts are written
    once, since both the numeric totals and the libraries read them."""
    out_dir = out_dir or new_work_dir(spark, "documented")
    source_files = _t(spark, folder, "source_files")
    entries = P.files_to_parse(source_files)
    docs = write_table(D.documented_files(D.parse_documented(entries)), f"{out_dir}/documented_files")
    return D.documented_metrics(docs, P.extension_filter(source_files), _t(spark, folder, "stdlib_modules"))


def _documented_per_repo(spark: SparkSession, folder: str, column: str) -> DataFrame:
    repos = R.repositories(_t(spark, folder, "source_files"))
    return R.zero_filled(repos, _documented(spark, folder)).select("repository_url", column)


def documented_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _documented_per_repo(spark, folder, "number_of_lines")


def documented_libraries(spark: SparkSession, folder: str) -> DataFrame:
    return _documented_per_repo(spark, folder, "libraries")


def documented_nesting(spark: SparkSession, folder: str) -> DataFrame:
    return _documented_per_repo(spark, folder, "nesting_factor")


def documented_duplication(spark: SparkSession, folder: str) -> DataFrame:
    return _documented_per_repo(spark, folder, "code_duplication")


def documented_parameters(spark: SparkSession, folder: str) -> DataFrame:
    return _documented_per_repo(spark, folder, "average_parameters")


def documented_variables(spark: SparkSession, folder: str) -> DataFrame:
    return _documented_per_repo(spark, folder, "average_variables")


def repo_report_documented(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per line of the URL list, the report with the documented metrics."""
    out_dir = out_dir or new_work_dir(spark, "repo_report_documented")
    report = D.documented_report(_t(spark, folder, "repo_urls"), _documented(spark, folder, out_dir))
    return write_table(report, f"{out_dir}/report")


def library_first_component_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Across the corpus, how many repositories use each external package
    (first module component, documented definition)."""
    return D.package_repo_counts(_documented(spark, folder))


def library_associations(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """External packages that repositories use together."""
    out_dir = out_dir or new_work_dir(spark, "library_associations")
    libraries = _documented(spark, folder, out_dir).select("repository_url", F.explode("libraries").alias("package"))
    return associations.library_associations(write_table(libraries, f"{out_dir}/packages"))


def repo_report_comparison(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Per line of the URL list, the coded and the documented report side by
    side with their differences, showing where the two definitions diverge."""
    out_dir = out_dir or new_work_dir(spark, "repo_report_comparison")
    coded = reports.repo_report(spark, folder, out_dir=f"{out_dir}/coded")
    documented = repo_report_documented(spark, folder, out_dir=f"{out_dir}/documented")
    return write_table(D.compare_reports(coded, documented), f"{out_dir}/comparison")
