"""Diagnostics that explain each plant's score and assess the robustness of its verdict."""
