"""Minimal source files for hand-checkable tests. All records and data errors are synthetic."""

from smeltery.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def _build_csv_text(*lines: str, end: str = "\r\n") -> str:
    return "".join(line + end for line in ("header", *lines))


SOURCE_FILES = {
    f"{CUSTOMERS}/a.csv": _build_csv_text(
        "1,KD1, Ada ,Vale,m,,2024-01-02",
        "1,KD1,Ada,Old,S,M,2023-01-01",
        ",KD2,No,Id,,,",
    ),
    f"{PRODUCTS}/a.csv": _build_csv_text(
        "10,CP-TN-P1,Tent,90,M ,2023-01-01,1900-01-01",
        "11,CP-TN-P1,Tent,,R ,2024-01-01,",
    ),
    f"{SALES}/a.csv": _build_csv_text(
        "SO1,P1,1,20240301,20240310,20240315,40,2,25",
        "SO3,P1,1,0,20240310,20240315,50,2,25",
    ),
    f"{SALES}/b.csv": _build_csv_text(
        "SO2,P9,x,20240301,tbd,,51,2,", "SO4,P1,1,2024", end="\n"
    ),
    f"{DEMOGRAPHICS}/a.csv": _build_csv_text("NASKD1,1980-05-06,F", "KD2,2024-06-02,"),
    f"{LOCATIONS}/a.csv": _build_csv_text("KD-1,DE"),
    f"{CATEGORIES}/a.csv": _build_csv_text("CP_TN,Camping,Tents,Yes"),
}
