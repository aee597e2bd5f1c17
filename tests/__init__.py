"""Tests for the warehouse library."""

import pytest

pytest.register_assert_rewrite("tests.comparing")
