"""The old console report over the invented export, against its text written out."""

from __future__ import annotations

from golden import GOLDEN_LINES, golden_frame

from blotter.plans.legacy import legacy_report_text, positional_results

# The header counts as a line: its year is blank, its block is `Block`, its type `Type`.
# Each section's first year and type are skipped, as is every lower-case `u`, and the
# eleventh type does not fit. Rows 7 and 8 have quoted commas, which shift their flags.
REPORT = """\
FINISHING REPORT[1/4].......

FINISHING REPORT[2/4].......

FINISHING REPORT[3/4].......

FINISHING REPORT[4/4].......


------NUMBER OF CRIMES SORTED BY YEAR-----
---------------  START  ------------------

1    ('2011', 1)

2    ('2012', 1)

3    ('2013', 1)

4    ('2014', 1)

5    ('2015', 1)

6    ('2016', 3)

7    ('2017', 3)

8    ('2018', 4)

------------  END OF REPORT  -------------


-------MOST FREQUENT CRIMES REPORT--------
---------------  START  ------------------

1    ('ASSAULT', 2)

2    ('BATTERY', 2)

3    ('BURGLARY', 1)

4    ('Bs 1', 1)

5    ('Bs 2', 1)

6    ('Bs 3', 1)

7    ('Bs 4', 1)

8    ('Bs 5', 1)

9    ('Bs 6', 1)

10    ('Bs 7', 1)

------------  END OF REPORT  -------------


-------MOST DANGEROUS PLACES REPORT-------
---------------  START  ------------------

1    ('004XX Q ST', 41.18)

2    ('001XX A ST', 17.65)

3    ('002XX B AVE', 11.76)

4    ('003XX C RD', 5.88)

5    ('Block', 5.88)

------------  END OF REPORT  -------------


-------PERCENTAGE OF DOMESTIC VIOLENCE-------

DOMESTIC VIOLENCE [%]:  0.143%

---------------END OF REPORT-----------------"""


def test_report_is_printed_line_for_line(spark):
    # Seven more invented rows, in one block, each with a year and a type of its own.
    lines = GOLDEN_LINES + [
        f"{20 + i},C,03/0{i}/201{i} 01:00:00 AM,004XX Q ST,0,Bus {i},D,P,true,false,x" for i in range(1, 8)
    ]
    report = legacy_report_text(spark, positional_results(golden_frame(spark, lines)))
    assert [r.text for r in report.orderBy("line_no").collect()] == REPORT.split("\n")
