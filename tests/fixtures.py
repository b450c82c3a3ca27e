"""Small hand-made extracts with hand-computed results. All names and numbers are made up."""

import os

HEADER = "country,year,c2,sex,city,c5,c6,c7,c8,value,c10"

BOTH_ROWS = [
    "Alba,2010,,Both,Aster,,,,,900000,",
    "Alba,2012,,Both,Aster,,,,,1000000,",
    "Alba,2012,,Both,Birch,,,,,600000,",
    "Alba,2012,,Both,Birch,,,,,700000,",
    "Alba,2012,,Both,Cedar,,,,,999999.5,",
    'Alba,2012,,Both,"Dale, East",,,,,500000,',
    "Alba,2012,,Both,Fir,,,,,400000,",
    "Alba,2012,,Both,Elm,,,,,400000,",
    "Alba,2005,,Both,Gorse,,,,,3000000,",
    "Alba,2005,,Both,Holly,,,,,2000000,",
    "Alba,2013,,Both,Aster,,,,,unknown,",
    "Bora,2008,,Both,Aster,,,,,250000,",
    "Bora,2008,,Both,Iris,,,,,,",
    "Cyra,2011,,Both,Juniper,,,,,1.2e7,",
    "Dova,2011,,Both,Kelp,,,,,NaN,",
    "note,short trailer row",
]

FM_ROWS = [
    "Alba,2010,,Male,Aster,,,,,999,",
    "Alba,2012,,Male,Aster,,,,,100,",
    "Alba,2012,,Male,Birch,,,,,200,",
    "Alba,2012,,Female,Aster,,,,,500,",
    "Bora,2008,,Male,Aster,,,,,100,",
    "Bora,2006,,Female,Aster,,,,,300,",
    "Cyra,2011,,Male,Juniper,,,,,50,",
    "Dova,2011,,Male,Kelp,,,,,0,",
    "Dova,2011,,Female,Kelp,,,,,0,",
    "Elda,2011,,Female,Larch,,,,,100,",
    "Elda,2011,,Male,Larch,,,,,100,",
    "Elda,2011,,Unknown,Larch,,,,,200,",
]


def write_csv(folder: str, name: str, rows: list[str], header: str = HEADER) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join([header, *rows]) + "\n")
    return path
