"""Command-line interface: `python -m pointmill JOB --data FOLDER [options]`."""

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import replace

from pointmill.catalog import GROUPS, JOBS, get_module_jobs
from pointmill.plans.month_end import RESULT_SCHEMAS
from pointmill.session import build_session, configure_shuffle_partitions
from pointmill.settings import DEFAULTS, AgeRule, Basis, RunSettings
from pointmill.sources.folders import resolve_output_folder
from pointmill.sources.inputs import open_inputs
from pointmill.sources.results import register_results, write_result


def format_job_list() -> str:
    """Format the jobs by group, each with the first line of its docstring."""
    lines = []
    for title, module in GROUPS.items():
        lines.append(f"\n{title}:")
        for name, job in get_module_jobs(module).items():
            lines.append(f"  {name:<30}{inspect.getdoc(job).splitlines()[0]}")
    return "\n".join(lines)


def build_argument_parser() -> argparse.ArgumentParser:
    """Build the command-line argument parser."""
    parser = argparse.ArgumentParser(
        prog="pointmill",
        description="Run one job on a folder or database of month-end tables.",
        epilog=format_job_list(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add = parser.add_argument
    add("job", choices=JOBS, metavar="JOB", help="one of the jobs listed below")
    add(
        "--data",
        required=True,
        help="folder with the input tables, or catalog:DATABASE",
    )
    add(
        "--output",
        help="folder for written tables (default: a new one in spark.checkpoint.dir)",
    )
    add(
        "--archive",
        help="archive of monthly snapshots to use in place of prior_components",
    )
    add(
        "--month",
        type=int,
        help="month to work on, as YYYYMM (default: the valuation month)",
    )
    add(
        "--no-rounding",
        action="store_true",
        help="keep the cents of cover and premiums",
    )
    add(
        "--alloc-level",
        type=int,
        default=DEFAULTS.basis.alloc_level,
        help="annual premium from which more of it buys units (default: %(default)s)",
    )
    add(
        "--age-rule",
        choices=[rule.value for rule in AgeRule],
        default=DEFAULTS.basis.age_rule.value,
        help="rule for the age at entry (default: %(default)s)",
    )
    add(
        "--files-per-batch",
        type=int,
        default=DEFAULTS.files_per_batch,
        help="most files in one batch of a stream (default: %(default)s)",
    )
    add(
        "--save-as",
        metavar="NAME",
        help="store the job's report as this table in the output",
    )
    add(
        "--register-in",
        metavar="DATABASE",
        help="enter the stored results in this database",
    )
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its report."""
    parser = build_argument_parser()
    args = parser.parse_args(argv)
    try:
        settings = RunSettings(
            month=args.month,
            basis=Basis(not args.no_rounding, args.alloc_level, AgeRule(args.age_rule)),
            output_dir=args.output,
            archive_dir=args.archive,
            files_per_batch=args.files_per_batch,
        )
        spark = build_session(f"pointmill {args.job}")
        if args.register_in and not spark.catalog.databaseExists(args.register_in):
            raise FileNotFoundError(f"there is no database {args.register_in}")
        if (input_bytes := open_inputs(spark, args.data).size()) is not None:
            configure_shuffle_partitions(spark, input_bytes)
        output = resolve_output_folder(spark, settings)
        report_df = JOBS[args.job](
            spark, args.data, replace(settings, output_dir=output.path)
        )
        if args.save_as:
            report_df = write_result(report_df, output, args.save_as)
        if args.register_in:
            saved_tables = {*RESULT_SCHEMAS, args.save_as}.intersection(output.names())
            register_results(output, sorted(saved_tables), args.register_in)
    except (ValueError, FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"pointmill: {error}\n")
    report_df.show(args.show, truncate=40)
    if output.exists():
        print(f"Tables are in {output.path}")
