"""A small export invented for the tests, with its expected answers.

It has a header with an extra column, quoted commas (rows 7 and 8), blank
date and flags (row 9) and a BR row. Blocks are named by their street letter.
"""

from __future__ import annotations

# Invented incident rows, not real records.
GOLDEN_LINES = [
    "ID,Case,Date,Block,Code,Type,Description,Place,Arrest,Domestic,Extra",
    "1,C1,01/15/2016 09:00:00 AM,001XX A ST,0820,THEFT,PETTY,STREET,true,false,x",
    "2,C2,02/29/2016 11:30:00 PM,001XX A ST,0486,BATTERY,SIMPLE,HOME,true,true,x",
    "3,C3,07/04/2017 12:00:00 AM,002XX B AVE,0820,THEFT,PETTY,STORE,false,false,x",
    "4,C4,12/31/2017 11:59:59 PM,002XX B AVE,0820,THEFT,PETTY,STREET,true,false,x",
    "5,C5,01/01/2018 12:00:00 PM,003XX C RD,0486,BATTERY,SIMPLE,HOME,false,true,x",
    "6,C6,03/10/2018 08:15:00 AM,001XX A ST,0560,ASSAULT,SIMPLE,STREET,false,false,x",
    '7,C7,05/20/2018 06:45:00 PM,003XX C RD,0820,THEFT,PETTY,"SCHOOL, PUBLIC",false,true,x',
    '8,C8,06/01/2018 01:00:00 AM,002XX B AVE,0560,ASSAULT,SIMPLE,"SCHOOL, PUBLIC, YARD",false,false,x',
    "9,C9,,001XX A ST,0610,BURGLARY,ENTRY,HOME,,,x",
    "BR0,C0,01/01/2015 01:00:00 AM,009XX Z ST,0820,THEFT,PETTY,STREET,true,true,x",
]

A, B, C, Z = "001XX A ST", "002XX B AVE", "003XX C RD", "009XX Z ST"


def golden_frame(spark, lines=GOLDEN_LINES, first_line_no: int = 1):
    """The lines as an export table of (line_no, line)."""
    rows = [(first_line_no + i, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no long, line string")
