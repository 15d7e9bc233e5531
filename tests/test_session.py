"""Steps in shared storage."""

from tabclass.plans import storage
from tabclass.session import checkpoint_root, stored, stored_alone


def test_steps_of_a_result_are_deleted_and_others_stay(spark):
    earlier = stored(spark.range(5), "earlier")
    made = []

    def make():
        made.append(stored(earlier.where("id > 1"), "on-the-way"))
        return made[0].selectExpr("id * 2 as id")

    result = stored_alone(make, "result")
    assert sorted(r.id for r in result.collect()) == [4, 6, 8]
    assert earlier.count() == 5
    assert not storage.exists(spark, f"{checkpoint_root(spark)}/tabclass/steps/on-the-way/" + made[0].inputFiles()[0].split("/")[-2])
