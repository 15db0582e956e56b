"""Readers for the raw inputs. Values are read as is; parsing them is left to validation."""
