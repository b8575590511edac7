from martkit.workspace import run_folder, shared_folder


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    root = shared_folder(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
