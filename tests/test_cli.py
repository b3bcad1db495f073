import os

from granary.plans.cli import main


def test_cli_runs_a_job_on_text_files(spark, tmp_out):
    os.makedirs(f"{tmp_out}/in")
    with open(f"{tmp_out}/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write("h1,h2\nx,y\nx,\n")
    report = main(["field_frequency", f"{tmp_out}/in", f"{tmp_out}/out"])
    assert report["lines_read"] == 2
    text = "".join(open(os.path.join(f"{tmp_out}/out", n), encoding="utf-8").read()
                   for n in sorted(os.listdir(f"{tmp_out}/out")) if n.startswith("part-"))
    assert text == "x\t2\ny\t1\n"
