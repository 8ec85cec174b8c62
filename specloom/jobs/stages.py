"""The end-to-end study pipeline, from uploaded sheets to the report and the SQL store.

Stages exchange typed Parquet tables under ``tables`` in the output directory, so each can be run independently. The
CSV and JSON directories next to it are exports for other tools and are not read by any stage.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from specloom.jobs import outputs
from specloom.jobs.ingest import import_candidate_files, import_metrics_files
from specloom.jobs.outputs import (
    open_metrics_cache,
    resolve_output_dir,
    write_candidates,
)
from specloom.operators.frames import coerce_numeric
from specloom.plans import candidates, sheets
from specloom.plans.candidates import MODEL_KEY, spread_to_rows
from specloom.plans.linking import integrate, with_link
from specloom.plans.report import write_report
from specloom.plans.repos import roll_up
from specloom.rules import DEFAULT_RULES, MatchRules
from specloom.schema import CLEAN_ROW, MAPPING_SCHEMA, MEASURES, REPO_ID, ROW_ID
from specloom.sources.files import exists, read_text_file, write_note
from specloom.sources.formats import materialize_parquet, write_csv, write_json
from specloom.sources.store import open_store, replace_store
from specloom.sources.tables import read_table
from specloom.workspace import materialize

log = logging.getLogger(__name__)

STAGES = (
    "check",
    "clean",
    "candidates",
    "link",
    "metrics",
    "integrate",
    "roll_up",
    "report",
    "store",
)
CANDIDATE_SOURCES = ("catalog", "answers", "files")
PROGRESS_FILE = "_LAST_FINISHED_STAGE"


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
    source: str = "catalog",
    seed_cache: bool = False,
) -> DataFrame:
    """Run the pipeline from the uploaded sheets to the stored tables, and return the repository-level table.

    Rerunning with the same ``out_dir`` resumes an interrupted run after its last completed stage. After a complete
    run it starts over, keeping only the metrics cache. If ``stage`` is given, run only that stage and return its output.

    ``source`` selects where candidates come from: the ``catalog``, the hub's landed search responses (``answers``), or
    saved ``files`` keyed by row id. With ``seed_cache``, missing metrics cache entries are filled from saved cache
    files first, then from the hub's responses.
    """
    if stage is not None and stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; the stages are {', '.join(STAGES)}")
    if source not in CANDIDATE_SOURCES:
        raise ValueError(
            f"Unknown source {source!r}; the sources are {', '.join(CANDIDATE_SOURCES)}"
        )
    pipeline = StudyPipeline(
        spark, data_dir, resolve_output_dir(spark, out_dir), rules, source, seed_cache
    )
    for stage_name in (
        [stage] if stage else STAGES[pipeline.n_finished() % len(STAGES) :]
    ):
        result_df = pipeline.run(stage_name)
    return result_df


def run_from_landed_answers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stage: str | None = None,
    rules: MatchRules = DEFAULT_RULES,
    source: str = "answers",
) -> DataFrame:
    """Run all stages without a catalog, using the hub's landed search responses and a cache seeded from saved files."""
    return run_all_stages(
        spark, data_dir, out_dir, stage, rules, source, seed_cache=True
    )


@dataclass(frozen=True)
class StudyPipeline:
    """The pipeline for one data directory and one output directory. Each method in ``STAGES`` returns its output."""

    spark: SparkSession
    data_dir: str
    folder: str
    rules: MatchRules
    source: str
    seed_cache: bool

    def n_finished(self) -> int:
        """Return the number of leading stages whose output is complete and up to date."""
        last_stage = read_text_file(self.spark, self._path(PROGRESS_FILE))
        return STAGES.index(last_stage) + 1 if last_stage in STAGES else 0

    def run(self, stage: str) -> DataFrame:
        """Run one stage, first marking it and all downstream stages as unfinished."""
        stage_index = STAGES.index(stage)
        n_finished = self.n_finished()
        if stage_index < n_finished:
            write_note(
                self.spark,
                self._path(PROGRESS_FILE),
                STAGES[stage_index - 1] if stage_index else "",
            )
        log.info("Running the stage %s", stage)
        result_df = getattr(self, stage)()
        if stage_index <= n_finished:
            write_note(self.spark, self._path(PROGRESS_FILE), stage)
        return result_df

    def check(self) -> DataFrame:
        """Validate the sheets. Failures are reported but do not stop the run, since valid records are still usable."""
        lines_df = self._save(
            sheets.classify_lines(self._table("sheet_lines")), outputs.CLASSIFIED_LINES
        )
        checks_df = materialize(
            sheets.check_sheets(
                lines_df, sheets.sheet_headers(lines_df.filter("kind = 'header'"))
            )
        )
        write_json(checks_df, self._path(outputs.SHEET_CHECKS))
        if n_invalid := checks_df.filter("NOT is_ok").count():
            log.warning(
                "%d sheets lack columns or have bad lines; see %s",
                n_invalid,
                self._path(outputs.SHEET_CHECKS),
            )
        return checks_df

    def clean(self) -> DataFrame:
        records_df, bad_lines_df = sheets.clean_models(
            self._load(outputs.CLASSIFIED_LINES)
        )
        write_json(bad_lines_df, self._path(outputs.BAD_LINES))
        return self._save_and_export(records_df.select(*CLEAN_ROW), outputs.CLEAN)

    def candidates(self) -> DataFrame:
        """Find candidates. A search depends only on model name and provider, so its hits are stored once per pair."""
        clean_df = self._load(outputs.CLEAN)
        models_df = clean_df.select(*MODEL_KEY).distinct()
        if self.source == "catalog":
            candidates_df = candidates.candidates_per_model(
                models_df, self._table("hub_catalog"), self.rules
            )
        elif self.source == "answers":
            candidates_df = candidates.answers_per_model(
                models_df, self._table("search_responses"), self.rules
            )
        else:
            imported_df = import_candidate_files(self.spark, self.data_dir, self.folder)
            candidates_df = candidates.candidates_from_files(clean_df, imported_df)
        row_candidates_df = self._per_row(self._save(candidates_df, outputs.CANDIDATES))
        write_candidates(row_candidates_df, self.folder)
        return row_candidates_df

    def link(self) -> DataFrame:
        links_df = with_link(self._load(outputs.CANDIDATES), self.rules)
        return self._save_and_export(
            self._per_row(links_df).select(*MAPPING_SCHEMA), outputs.MAPPING
        )

    def metrics(self) -> DataFrame:
        mapping_df = self._load(outputs.MAPPING)
        cache = open_metrics_cache(self.spark, self.data_dir, self.folder)
        if self.seed_cache:
            cache.seed(import_metrics_files(self.spark, self.data_dir, self.folder))
        refreshed_df = cache.refresh(
            mapping_df, read_table(self.spark, self.data_dir, "repo_responses")
        )
        self._save(
            refreshed_df.join(
                mapping_df.select(REPO_ID).distinct(), REPO_ID, "left_semi"
            ),
            outputs.LINKED_METRICS,
        )
        return refreshed_df

    def integrate(self) -> DataFrame:
        clean_df = coerce_numeric(self._load(outputs.CLEAN), MEASURES)
        mapping_df = self._load(outputs.MAPPING)
        return self._save_and_export(
            integrate(clean_df, mapping_df, self._load(outputs.LINKED_METRICS)),
            outputs.ROW_LEVEL,
        )

    def roll_up(self) -> DataFrame:
        return self._save_and_export(
            roll_up(self._load(outputs.ROW_LEVEL)), outputs.REPO_LEVEL
        )

    def report(self) -> DataFrame:
        return write_report(
            self._load(outputs.ROW_LEVEL),
            self._load(outputs.REPO_LEVEL),
            self._path(outputs.REPORT),
        )

    def store(self) -> DataFrame:
        replace_store(
            self._load(outputs.ROW_LEVEL),
            self._load(outputs.REPO_LEVEL),
            self._path(outputs.STORE),
        )
        return open_store(self.spark, self._path(outputs.STORE))[1]

    def _per_row(self, df: DataFrame) -> DataFrame:
        return (
            df
            if ROW_ID in df.columns
            else spread_to_rows(self._load(outputs.CLEAN), df)
        )

    def _table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, spread=True)

    def _save(self, df: DataFrame, name: str) -> DataFrame:
        return materialize_parquet(df, self._path(f"{outputs.TABLES}/{name}"))

    def _save_and_export(self, df: DataFrame, name: str) -> DataFrame:
        saved_df = self._save(df, name)
        write_csv(saved_df, self._path(name))
        return saved_df

    def _load(self, name: str) -> DataFrame:
        """Read an upstream stage's table. An uncommitted write is treated as a missing table."""
        path = self._path(f"{outputs.TABLES}/{name}")
        if not exists(self.spark, f"{path}/_SUCCESS"):
            raise FileNotFoundError(
                f"Missing or unfinished input: {path}; run the stage that writes it first"
            )
        return self.spark.read.parquet(path)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"
