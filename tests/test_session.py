from tabula.session import new_sandbox, shared_root


def test_sandbox_lives_under_the_shared_folder(spark):
    root = shared_root(spark)
    a, b = new_sandbox(spark, "x"), new_sandbox(spark, "x")
    assert a.root.startswith(root) and a.root != b.root
    assert a.path("/lake/risk/v3/t/") == a.root + "/lake/risk/v3/t"
    assert a.database("risk_v3") != b.database("risk_v3")
