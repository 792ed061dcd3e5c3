"""Executor-side local search for the joint remap: reassign meters among the plants of one tile."""

from typing import NamedTuple

import numpy as np

from meterproof.functions.stats import RANK_DECIMALS
from meterproof.matching.tiles import Tile
from meterproof.matching.vectors import MeterMatrix, meter_set_correlation

CHANGE_COST = 0.02
MIN_MOVE_GAIN = 1e-6
MOVE_SCHEMA = "location_id bigint, giver bigint, taker bigint, profit double"
UNASSIGNED = -1


def agreement(
    reported: np.ndarray, total: np.ndarray, n_meters: np.ndarray
) -> np.ndarray:
    return np.maximum(meter_set_correlation(reported, total, n_meters), 0) ** 2


class CandidateMove(NamedTuple):
    """A move of a meter from one plant to another, either of which may be ``UNASSIGNED``.

    Row indices in a tile follow id order, so moves sort the same way here as they do in Spark.
    """

    profit: float
    meter: int
    giver: int
    taker: int

    def parties(self) -> set[tuple[str, int]]:
        plants = {
            ("plant", plant)
            for plant in (self.giver, self.taker)
            if plant != UNASSIGNED
        }
        return {("meter", self.meter), *plants}


class MoveEvaluator:
    """Track the meter assignments of one tile and the gain of each possible move."""

    def __init__(self, tile: Tile):
        plants, meters = tile.seekers, tile.targets
        self.reported = plants["reported"]
        self.total = np.nan_to_num(plants["total"])
        self.count = np.nan_to_num(plants["n_meters"])
        self.meters = MeterMatrix(meters["id"], meters["series"])
        self.worth = meters["worth"].copy()
        row_by_code = {code: row for row, code in enumerate(plants["id"].tolist())}
        self.holder = np.array(
            [row_by_code.get(code, UNASSIGNED) for code in meters["holder"]]
        )
        self.mapped_to = np.array(
            [row_by_code.get(code, UNASSIGNED) for code in meters["mapped_to"]]
        )
        self.gains = [self._gains(plant) for plant in row_by_code.values()]

    def _gains(self, plant: int) -> np.ndarray:
        """Return the plant's gain from adding each meter, or removing one it already has."""
        signs = np.where(self.holder == plant, -1, 1)
        state = self.reported[plant], self.total[plant], self.count[plant]
        new_agreement = np.maximum(self.meters.fits_after_step(*state, signs), 0) ** 2
        link_adjustment = np.where(self.mapped_to == plant, CHANGE_COST, -CHANGE_COST)
        return new_agreement - agreement(*state) + signs * link_adjustment

    def offers(self) -> list[CandidateMove]:
        """Return each plant's best move that adds or removes a meter, if it has a net gain."""
        moves = []
        for plant, gains in enumerate(self.gains):
            net_gains = (gains - np.where(self.holder == plant, 0, self.worth)).round(
                RANK_DECIMALS
            )
            meter = len(net_gains) - 1 - int(net_gains[::-1].argmax())
            if net_gains[meter] > MIN_MOVE_GAIN:
                from_plant = int(self.holder[meter])
                to_plant = UNASSIGNED if from_plant == plant else plant
                moves.append(
                    CandidateMove(float(net_gains[meter]), meter, from_plant, to_plant)
                )
        return moves

    def trade(self, move: CandidateMove) -> None:
        _, meter, from_plant, to_plant = move
        self.holder[meter] = to_plant
        self.worth[meter] = 0
        for plant, sign in [(from_plant, -1), (to_plant, 1)]:
            if plant != UNASSIGNED:
                self.total[plant] += sign * self.meters.values[meter]
                self.count[plant] += sign * self.meters.present[meter]
                self.gains[plant] = self._gains(plant)
                self.worth = np.where(
                    self.holder == plant, -self.gains[plant], self.worth
                )

    def trade_to_the_end(self) -> None:
        """Apply the moves that rank first for their meter and plants, until convergence."""
        while moves := self.offers():
            blocked = set()
            for move in sorted(moves, reverse=True):
                if blocked.isdisjoint(move.parties()):
                    self.trade(move)
                blocked |= move.parties()


def find_moves(tile: Tile) -> dict:
    """Return all moves (null ``profit``) for a whole-county tile, else each plant's best move."""
    evaluator = MoveEvaluator(tile)
    plant_codes = tile.seekers["id"]
    initial_holders = evaluator.holder.copy()
    if tile.is_whole_area:
        evaluator.trade_to_the_end()
        moves = [
            (m, evaluator.holder[m], None)
            for m in np.flatnonzero(evaluator.holder != initial_holders)
        ]
    else:
        moves = [(move.meter, move.taker, move.profit) for move in evaluator.offers()]
    meter_indices = [meter for meter, _, _ in moves]
    return {
        "location_id": tile.targets["id"][meter_indices],
        "giver": tile.targets["holder"][meter_indices],
        "taker": [
            None if to_plant == UNASSIGNED else plant_codes[to_plant]
            for _, to_plant, _ in moves
        ],
        "profit": [net_gain for _, _, net_gain in moves],
    }
