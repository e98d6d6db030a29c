"""Tests for deskmart. All tickets, names and notes they generate are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
