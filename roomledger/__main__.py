"""Run one warehouse job by name: ``python -m roomledger NAME SOURCE_DIR [OUT_DIR]``.

Prints the first rows, or writes the whole result as Parquet to OUT_DIR.
``python -m roomledger --list`` lists the job names.
"""

from __future__ import annotations

import sys

from roomledger import reports
from roomledger.session import build_session


def main(argv: list[str]) -> int:
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return 0
    if argv[0] == "--list":
        print("\n".join(sorted(reports.__all__)))
        return 0
    name, source_dir = argv[0], argv[1]
    spark = build_session()
    df = getattr(reports, name)(spark, source_dir)
    if len(argv) > 2:
        df.write.parquet(argv[2])
    else:
        df.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
