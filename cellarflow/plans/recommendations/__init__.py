"""Single-user and batch recommendations, and profiling of the recommendation lists."""

from pyspark.sql import DataFrame, SparkSession

from cellarflow import presets
from cellarflow.jobs import refresh
from cellarflow.models.patterns import PatternScorer
from cellarflow.operators.ratings import look_up_persona
from cellarflow.plans.inputs import Inputs
from cellarflow.session import run_concurrently
from cellarflow.sources import schemas
from cellarflow.workspace import new_scratch_path
