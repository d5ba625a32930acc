"""Run one job from the command line and save its result as Parquet.

    python -m cinetally top_rated /data/tables /data/out/top_rated [--master local[8]]
    python -m cinetally top_rated /data/files /data/out/rows --text-files --report /data/out/top_rated

The job name is any function of ``cinetally.plans`` modules taking (spark, folder);
``--list`` prints them. With ``--text-files`` the folder holds plain text files below
``movie_lines``, ``rating_lines`` and ``text_lines``. ``--report`` names the folder for
what a job writes besides its rows: a text report or a table.
"""

from __future__ import annotations

import argparse
import inspect

from cinetally.plans import activity, core, deliveries, loads, movies, pairs, recommend, sampling, text, titles
from cinetally.session import build_session
from cinetally.sources.tables import TextFolder

MODULES = [core, movies, activity, deliveries, loads, text, titles, sampling, recommend, pairs]


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params[:2] == ["spark", "folder"]):
                found[name] = fn
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cinetally", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="Parquet folder for the result (must not exist)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--text-files", action="store_true", help="read text files, not Parquet tables")
    parser.add_argument("--report", metavar="DIR", help="new folder for the job's report or table")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return
    if args.job not in table or not args.folder or not args.output:
        parser.error("give a known job, an input folder and an output folder")
    options = {}
    if args.report:
        outputs = {"out_dir", "table_dir"} & set(inspect.signature(table[args.job]).parameters)
        if not outputs:
            parser.error(f"{args.job} writes nothing besides its rows")
        options[outputs.pop()] = args.report
    spark = build_session(args.master, args.shuffle_partitions)
    folder = TextFolder(args.folder) if args.text_files else args.folder
    table[args.job](spark, folder, **options).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
