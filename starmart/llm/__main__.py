"""Run a corpus job on the tables in a directory and write the result as Parquet."""

import argparse

from starmart.llm.jobs import JOBS
from starmart.session import start_session

if __name__ == "__main__":
    parser = argparse.ArgumentParser(prog="python -m starmart.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir")
    parser.add_argument("out_dir", help="a folder that does not exist yet")
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit gives it"
    )
    arguments = parser.parse_args()
    spark = start_session(f"starmart {arguments.job}", arguments.master)
    JOBS[arguments.job](spark, arguments.data_dir).write.parquet(arguments.out_dir)
